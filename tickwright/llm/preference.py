"""Preference pairs for training: one shared prompt and two completions with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(side: str) -> Column:
    """A side's turns in order; a turn that is repeated exactly counts once."""
    turn = F.when(F.col("side") == side, F.struct("turn", "role", "text"))
    return F.array_sort(F.collect_set(turn))


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|im_end|>\n"))


def _shared_turns(a: Column, b: Column) -> Column:
    """How many turns both sides begin with: same speaker, same text."""
    same = F.zip_with(
        a, b, lambda x, y: x.isNotNull() & y.isNotNull() & x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"])
    )
    differs = F.array_position(same, False)
    return F.when(differs == 0, F.size(same)).otherwise(differs - 1).cast("int")


def _completion(turns: Column, shared: Column) -> Column:
    """What follows the prompt, in parts; only what the assistant says is trained on."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    parts = F.transform(
        rest,
        lambda t: F.array(
            F.struct(_head(t).alias("text"), F.lit(False).alias("train")),
            F.struct(_body(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("train")),
        ),
    )
    return F.flatten(parts)


def format_preferences(turns: DataFrame) -> DataFrame:
    """Chosen and rejected conversations as (pair_id, prompt_turns, prompt, chosen, rejected).

    ``turns`` has pair_id, side ("chosen" or "rejected"), turn, role and text. The
    longest run of turns that both sides begin with becomes the prompt. Each
    completion is a list of parts with ``train``, which tells whether the loss
    covers them. A pair that lacks a side has an empty completion there and no
    prompt; a NULL role or text is rendered as empty.
    """
    sides = turns.groupBy("pair_id").agg(_turns("chosen").alias("a"), _turns("rejected").alias("b"))
    counted = sides.withColumn("prompt_turns", _shared_turns(F.col("a"), F.col("b")))
    shared = F.col("prompt_turns")
    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), shared), lambda t: F.concat(_head(t), _body(t))), "")
    return counted.select(
        "pair_id", "prompt_turns", prompt.alias("prompt"), _completion(F.col("a"), shared).alias("chosen"), _completion(F.col("b"), shared).alias("rejected")
    )
