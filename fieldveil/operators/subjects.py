"""Subjects: the users whose data must be anonymized, and flagging their events.

The subject set is small next to the event table (one row per requested user),
so flagging is a left join whose build side is the subject set.  Its size is
counted first: up to `broadcast_limit` ids it is broadcast, so the event table
is never shuffled.  Beyond that the join is a shuffle join salted on hot keys:
one user (a load-test account, say) may own a third of all events, and without
salt every one of those rows would land in a single reduce task.  Hot keys are
found from a sample of the event keys (a bounded list), their events are spread
over `salt_buckets` buckets by a hash of the row (deterministic, so a retried
task sends every row to the same bucket), and their subject rows are
replicated to match.
Rows are never dropped or capped; the salt only decides where a row is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.operators.rewrite import FLAG

DEFAULT_BROADCAST_LIMIT = 2_000_000
_SALT = "_subject_salt"


def subject_ids(source: DataFrame, key: str = "uuid", *, out_key: str | None = None,
                sample_fraction: float | None = None, seed: int = 0, row_key: Column | None = None,
                flag_col: str = FLAG) -> DataFrame:
    """Distinct non-null ids of `source[key]`, each once, with a constant flag of 1.

    Ids are compared as exact text: nothing is trimmed or case-folded.  With
    `sample_fraction`, each source row is first kept independently with that
    probability (before nulls and repeats are removed), a compatibility
    mode; with a `row_key` the draw is keyed and reproducible, otherwise it is
    Spark's seeded Bernoulli sample.
    """
    df = source
    if sample_fraction is not None:
        if row_key is not None:
            from fieldveil.functions.draws import keyed_uniform
            df = df.where(keyed_uniform(seed, "sample", row_key) < F.lit(sample_fraction))
        else:
            df = df.sample(withReplacement=False, fraction=sample_fraction, seed=seed)
    name = out_key or key
    return (df.where(F.col(key).isNotNull())
              .select(F.col(key).alias(name), F.lit(1).alias(flag_col))
              .distinct())


def union_subjects(*sources: DataFrame, key: str = "uuid", flag_col: str = FLAG) -> DataFrame:
    """Distinct union of several subject sets (already reduced to key and flag)."""
    df = sources[0].select(key)
    for other in sources[1:]:
        df = df.unionByName(other.select(F.col(other.columns[0]).alias(key)))
    return df.where(F.col(key).isNotNull()).distinct().select(key, F.lit(1).alias(flag_col))


def _hashable(dtype: T.DataType) -> bool:
    """Maps cannot be hashed by Spark; everything else can."""
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.StructType):
        return all(_hashable(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _hashable(dtype.elementType)
    return True


def _hot_keys(events: DataFrame, key: str, sample_fraction: float, min_share: float, max_keys: int,
              seed: int) -> list:
    """Keys holding at least `min_share` of a sample of the events (bounded list)."""
    sample = events.select(key).where(F.col(key).isNotNull()).sample(False, sample_fraction, seed)
    total = sample.count()
    if total == 0:
        return []
    threshold = max(2, int(total * min_share))
    rows = (sample.groupBy(key).count().where(F.col("count") >= threshold)
                  .orderBy(F.desc("count")).limit(max_keys).collect())
    return [r[0] for r in rows]


def flag_subjects(events: DataFrame, subjects: DataFrame, *, event_key: str = "uuid", subject_key: str | None = None,
                  how: str = "left", flag_col: str = FLAG, keep_subject_key: bool = False,
                  broadcast_limit: int = DEFAULT_BROADCAST_LIMIT, salt_buckets: int = 64,
                  hot_sample_fraction: float = 0.01, hot_min_share: float = 0.001,
                  max_hot_keys: int = 1000, salt_columns: Sequence[str] | None = None) -> DataFrame:
    """Join events to a subject set on one key, adding the flag column.

    `subjects` holds distinct non-null ids and the flag (see `subject_ids`).
    how="left" keeps every event with the flag 1 or null; "inner"/"left_semi"
    keep only subjects' events; "left_anti" keeps everyone else's (null keys
    included).  With differently named keys, `keep_subject_key` keeps the
    subject id column (null on unmatched rows).  The event columns keep their
    order; the flag (and subject key) come after them.
    """
    skey = subject_key or event_key
    clash = {flag_col, "_subject_id", _SALT, "_subject_salt_r"} & set(events.columns)
    if clash:
        raise ValueError(f"event columns clash with helper columns: {sorted(clash)}")
    subject_id, event_id = F.col(skey), F.col(event_key)
    if events.schema[event_key].dataType != subjects.schema[skey].dataType:
        # Ids read from different sources may disagree on type (bigint in one,
        # text in the other); compare them as text rather than let the
        # comparison fail or coerce "01" to 1.  The event column keeps its type.
        subject_id, event_id = subject_id.cast("string"), event_id.cast("string")
    subj = subjects.select(subject_id.alias("_subject_id"), F.col(flag_col))
    if how in ("left_semi", "left_anti"):
        subj = subj.select("_subject_id")

    n_subjects = subjects.count()
    if n_subjects <= broadcast_limit:
        joined = events.join(F.broadcast(subj), event_id == F.col("_subject_id"), how)
    elif events.isStreaming or how in ("right", "right_outer", "rightouter", "full", "outer", "full_outer", "fullouter"):
        # A stream cannot be sampled for hot keys up front, and copies of hot
        # subjects would come out as unmatched rows of their own.
        joined = events.join(subj, event_id == F.col("_subject_id"), how)
    else:
        hot = _hot_keys(events.select(event_id.alias("_event_id")), "_event_id", hot_sample_fraction,
                        hot_min_share, max_hot_keys, seed=17)
        is_hot = event_id.isin(hot) if hot else F.lit(False)
        hash_cols = [F.col(c) for c in (salt_columns or
                                        [f.name for f in events.schema.fields if _hashable(f.dataType)])]
        salted_events = events.withColumn(
            _SALT, F.when(is_hot, F.pmod(F.xxhash64(*hash_cols), F.lit(salt_buckets))).otherwise(F.lit(0))
        )
        subj_hot = F.col("_subject_id").isin(hot) if hot else F.lit(False)
        salted_subj = subj.withColumn(
            _SALT, F.explode(F.when(subj_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                             .otherwise(F.array(F.lit(0))))
        ).withColumnRenamed(_SALT, "_subject_salt_r")
        cond = (event_id == F.col("_subject_id")) & (F.col(_SALT) == F.col("_subject_salt_r"))
        joined = salted_events.join(salted_subj, cond, how)

    cols = [F.col(c) for c in events.columns]
    if how in ("left_semi", "left_anti"):
        return joined.select(*cols)
    if keep_subject_key:
        cols.append(F.col("_subject_id").alias(skey))
    cols.append(F.col(flag_col))
    return joined.select(*cols)


def subject_events(events: DataFrame, subjects: DataFrame, **kw) -> DataFrame:
    """Exactly the events of subjects, unchanged, repeats kept."""
    return flag_subjects(events, subjects, how="left_semi", **kw)


def non_subject_events(events: DataFrame, subjects: DataFrame, **kw) -> DataFrame:
    """Every event not belonging to a subject, null keys included."""
    return flag_subjects(events, subjects, how="left_anti", **kw)
