"""A small hand-made price series (all values invented for the tests).

It covers warm-up of the moving average, a dropped tick, midnight, other quote
currencies and short series. Expected processed values are rounded to 4 places.
"""

import datetime as dt

RAW = [
    ("AAAUSDT", "100", "2024-01-01 21:00:00+00:00"),
    ("BBBUSDT", "2", "2024-01-01 21:00:00+00:00"),
    ("CCCUSDT", "0.5", "2024-01-01 21:00:00+00:00"),
    ("AAABTC", "0.002", "2024-01-01 21:00:00+00:00"),
    ("USDTTRY", "30", "2024-01-01 21:00:00+00:00"),
    ("AAAUSDT", "110", "2024-01-01 22:00:00+00:00"),
    ("BBBUSDT", "3", "2024-01-01 22:00:00+00:00"),
    ("CCCUSDT", "NaN", "2024-01-01 22:00:00+00:00"),
    ("AAAUSDT", "99", "2024-01-01 23:00:00+00:00"),
    ("BBBUSDT", "abc", "2024-01-01 23:00:00+00:00"),
    ("AAAUSDT", "0", "2024-01-02 00:00:00+00:00"),
    ("AAAUSDT", "99", "2024-01-02 01:00:00+00:00"),
    ("AAAUSDT", "132", "2024-01-02 02:00:00+00:00"),
    ("AAAUSDT", "66", "2024-01-02 03:00:00+00:00"),
    ("AAAUSDT", "82.5", "2024-01-02 04:00:00+00:00"),
]


def t(day, hour):
    return dt.datetime(2024, 1, day, hour, 0, 0)


# symbol, timestamp, price, moving_avg, previous_price, price_change_pct, date
PROCESSED = [
    ("AAAUSDT", t(1, 21), 100.0, 100.0, None, None, dt.date(2024, 1, 1)),
    ("AAAUSDT", t(1, 22), 110.0, 105.0, 100.0, 10.0, dt.date(2024, 1, 1)),
    ("AAAUSDT", t(1, 23), 99.0, 103.0, 110.0, -10.0, dt.date(2024, 1, 1)),
    ("AAAUSDT", t(2, 1), 99.0, 102.0, 99.0, 0.0, dt.date(2024, 1, 2)),
    ("AAAUSDT", t(2, 2), 132.0, 108.0, 99.0, 33.3333, dt.date(2024, 1, 2)),
    ("AAAUSDT", t(2, 3), 66.0, 101.2, 132.0, -50.0, dt.date(2024, 1, 2)),
    ("AAAUSDT", t(2, 4), 82.5, 95.7, 66.0, 25.0, dt.date(2024, 1, 2)),
    ("BBBUSDT", t(1, 21), 2.0, 2.0, None, None, dt.date(2024, 1, 1)),
    ("BBBUSDT", t(1, 22), 3.0, 2.5, 2.0, 50.0, dt.date(2024, 1, 1)),
    ("CCCUSDT", t(1, 21), 0.5, 0.5, None, None, dt.date(2024, 1, 1)),
]


def raw_frame(spark):
    return spark.createDataFrame(RAW, "symbol string, price string, timestamp string")


def rounded(row):
    return tuple(round(v, 4) if isinstance(v, float) else v for v in row)
