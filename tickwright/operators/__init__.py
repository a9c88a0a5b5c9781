"""DataFrame → DataFrame operators over ticks and processed rows."""
