"""Type-2 history (slowly changing dimension) of keyed rows.

A history row is one version of a key with a half-open validity interval
[valid_from, valid_to); `valid_to` is NULL while the version is current. A
batch applied at `run_ts` changes a key only when a checked column differs
from its current version (NULL-safe); new keys get a first version; keys
absent from the batch stay current. Versions of zero length (a key changed
twice at the same instant) are dropped.

Applying a sequence of batches needs no loop: per key, the current version
and the batch rows are ordered by (run_ts, load order), and a row starts a
new version exactly when its checked values differ from the row before it.
`lag` finds the starts and `lead` closes them, in one window partitioned by
the key, so a symbol present in every batch is still spread over all tasks by
its dates. Closed versions never enter the window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.staging import KEY, STAGED_COLUMNS, VALUE_TIEBREAK, keep_one_per_key, normalize, valid_rows


class HistoryError(ValueError):
    """A batch cannot be applied: NULL or repeated keys, or time going back."""


def _differs(cols: tuple[str, ...]) -> Column:
    conds = [~F.col(c).eqNullSafe(F.col(f"_prev_{c}")) for c in cols]
    return reduce(lambda a, b: a | b, conds)


def load_batches(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """One staged batch per load, stamped with its run's start time.

    A batch is the load's valid rows, normalized, one per (symbol, trade_date)
    by the value tiebreak. Loads missing from the run log have no time and
    are not applied.
    """
    norm = normalize(valid_rows(raw)).select("load_id", *STAGED_COLUMNS)
    # A bar's rows are brought together once, for its loads and for the steps from load to load.
    per_load = keep_one_per_key(norm.repartition(*KEY), VALUE_TIEBREAK, ("load_id", *KEY))
    stamped = per_load.join(runs.select("load_id", F.col("started_at").alias("run_ts")), "load_id")
    return stamped


def without_repeats(batches: DataFrame, key: tuple[str, ...] = KEY, check: tuple[str, ...] = ("close_price",)) -> DataFrame:
    """Batches without rows that can start no version, as the batch before has the same checked values.

    All rows of a key's latest instant stay, so that instant can be undone and applied anew.
    """
    w = Window.partitionBy(*key).orderBy("run_ts", "load_id")
    prevs = [F.lag(c).over(w).alias(f"_prev_{c}") for c in check]
    latest = F.max("run_ts").over(Window.partitionBy(*key)).alias("_latest")
    flagged = batches.select("*", *prevs, F.lag("run_ts").over(w).isNull().alias("_first"), latest)
    return flagged.where(F.col("_first") | _differs(check) | (F.col("run_ts") == F.col("_latest"))).select(*batches.columns)


def validate_batches(batches: DataFrame, key: tuple[str, ...] = KEY) -> None:
    """Reject a batch set with NULL keys or a key repeated within one batch."""
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    stats = batches.agg(F.count_if(null_key).alias("nulls")).first()
    if stats["nulls"]:
        raise HistoryError(f"{stats['nulls']} batch rows have a NULL key")
    dup = batches.groupBy("run_ts", "load_id", *key).count().where("count > 1").limit(1).count()
    if dup:
        raise HistoryError("a key occurs more than once in one batch")


def apply_batches(
    history: DataFrame | None,
    batches: DataFrame,
    key: tuple[str, ...] = KEY,
    check: tuple[str, ...] = ("close_price",),
    validate: bool = True,
) -> DataFrame:
    """History after applying every batch in order of (run_ts, load_id).

    `batches` holds the tracked columns plus `run_ts` and `load_id` (any
    orderable batch id). `history` is the previous history table or None.
    Times never go backwards: the earliest batch must not be older than the
    newest version start already in the history. With `validate`, this and the
    keys are checked first, which reads the batches once more.
    """
    tracked = [c for c in batches.columns if c not in ("run_ts", "load_id")]
    if validate:
        validate_batches(batches, key)
    if validate and history is not None:
        newest = history.agg(F.max("valid_from").alias("t")).first()["t"]
        oldest = batches.agg(F.min("run_ts").alias("t")).first()["t"]
        if newest is not None and oldest is not None and oldest < newest:
            raise HistoryError(f"batch time {oldest} is before the history's latest version {newest}")
    incoming = batches.select(*tracked, F.col("run_ts").alias("valid_from"), F.col("load_id").cast("bigint").alias("_ord"), F.lit(False).alias("_cur"))
    if history is None:
        seq = incoming
        closed = None
    else:
        current = history.where(F.col("valid_to").isNull()).select(
            *tracked, "valid_from", F.lit(None).cast("bigint").alias("_ord"), F.lit(True).alias("_cur")
        )
        seq = current.unionByName(incoming)
        closed = history.where(F.col("valid_to").isNotNull())
    # The current version sorts before a batch at the same instant.
    w = Window.partitionBy(*key).orderBy("valid_from", F.col("_cur").desc(), "_ord")
    prevs = [F.lag(c).over(w).alias(f"_prev_{c}") for c in check]
    first = F.lag("valid_from").over(w).isNull()
    flagged = seq.select("*", *prevs, first.alias("_first"))
    starts = flagged.where(F.col("_cur") | F.col("_first") | _differs(check)).select(*tracked, "valid_from", "_cur", "_ord")
    # Ties at one instant keep the batch order, so the last batch's version is current.
    w2 = Window.partitionBy(*key).orderBy("valid_from", F.col("_cur").desc(), "_ord")
    versions = (
        starts.withColumn("valid_to", F.lead("valid_from").over(w2))
        .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
        .drop("_cur", "_ord")
    )
    return versions if closed is None else closed.select(*versions.columns).unionByName(versions)


def snapshot_replay(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """The bar history after applying every load, in start-time order."""
    # Each batch was grouped by its key, so its keys need no check.
    return apply_batches(None, load_batches(raw, runs), validate=False)


def as_of(history: DataFrame, t: str | Column) -> DataFrame:
    """Versions valid at instant t: valid_from <= t < valid_to (or current)."""
    t = F.lit(t).cast("timestamp") if isinstance(t, str) else t
    live = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return history.where(live)


def before(history: DataFrame, t: Column) -> DataFrame:
    """The history as it stood before any batch of instant t or later: versions since then go, those they closed open again."""
    return history.where(F.col("valid_from") < t).withColumn("valid_to", F.when(F.col("valid_to") < t, F.col("valid_to")))


def snapshot_as_of(history: DataFrame, t: str | Column) -> DataFrame:
    """The staged bars as the history knew them at instant t."""
    return as_of(history, t).select(*STAGED_COLUMNS)


def revisions(history: DataFrame, key: tuple[str, ...], value: str) -> DataFrame:
    """Each version with the value of the version it replaced."""
    w = Window.partitionBy(*key).orderBy("valid_from")
    return history.withColumn(f"previous_{value}", F.lag(value).over(w)).withColumn(
        "revision", F.row_number().over(w) - 1
    )
