"""Detect duplicate rows and rework without deduplicating the entire log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.operators.joins import fits_broadcast, lookup
from taktline.operators.sieve import sieve
from taktline.session import materialize


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _find_duplicate_candidate_bikes(log: DataFrame) -> DataFrame:
    """Return every bike with a task logged more than once, possibly with some false positives.

    Each task sets one bit in a 64-bit mask, chosen by its task number or else its hash. A bike with as many set bits as
    rows has no repeated task. Bit collisions can only cause false positives.
    """
    task_bit = "shiftleft(1L, pmod(coalesce(try_cast(substr(task_id, 2) AS INT), hash(task_id)), 64))"
    bikes = log.groupBy("bike_unit_id").agg(
        F.expr(f"count(*) > bit_count(bit_or({task_bit})) AS suspect")
    )
    return bikes.where("suspect").drop("suspect")


def copies_on_suspect_bikes(log: DataFrame) -> DataFrame:
    """Return the distinct rows, with their ``copies`` count, for bikes that may have a task logged more than once."""
    candidate_bikes = materialize(_find_duplicate_candidate_bikes(log))
    join_keys = ["bike_unit_id"]
    candidate_rows = (
        log
        if fits_broadcast(candidate_bikes)
        else materialize(sieve(log, candidate_bikes, join_keys)[0])
    )
    return count_duplicates(lookup(candidate_rows, candidate_bikes, join_keys))
