"""Gap-based sessionization of per-entity event sequences.

Events of one entity (a passenger; NULL entities form one group) are ordered by
time, then by id as text. The gap to the previous event is measured on times
truncated to whole seconds. Two counter rules are supported:

* ``gap``   – the counter starts at 0 and rises by one at every gap strictly
  over ``gap_seconds``; the session id is ``<entity>_<counter>``.
* ``reset`` – additionally, a gap of exactly 0 seconds restarts the counter at 0,
  so same-second events reuse earlier session ids (the historical rule).

Events without a time get a NULL session and do not affect other events.

Scale design
------------
A plain ``Window.partitionBy(entity)`` puts every event of an entity into one
task; with one entity holding a third of all rows that task never finishes.
Instead each entity's timeline is cut into fixed time buckets:

1. A window over ``(entity, bucket)`` computes, inside each bucket, the lag,
   the running count of breaks and the running "last reset" value.
2. The rows are aggregated to one row per ``(entity, bucket)``: first and last
   time, number of internal breaks, last internal reset.
3. A window over the small bucket table, per entity in bucket order, turns the
   bucket rows into carried-in values: previous event time, counter base and
   last reset before the bucket. Even the hottest entity has only one row per
   bucket here.
4. The bucket table joins back to the events on ``(entity, bucket)``.

Steps 1 and 2 read the events separately, the second reading times and keys only.
That makes three hash exchanges: all columns by ``(entity, bucket)``, the narrow
columns likewise, and the bucket table by entity; small bucket tables are
broadcast for the join. Events without a time are spread by a hash of their id over
buckets far before any real time, so they never gather in one task either.

The final counter is ``base + running breaks``; with the reset rule it is that
minus the latest reset value seen so far. The result is independent of input
order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 300
DEFAULT_BUCKET_SECONDS = 6 * 3600

# Buckets of events without a time: so many, from this one downwards.
UNTIMED_BUCKETS = 4096
FIRST_UNTIMED_BUCKET = -10**15


def time_bucket(ts: Column, tie: Column, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """The time bucket of an event, or one of many others by a hash of ``tie`` without a time."""
    spread = F.lit(FIRST_UNTIMED_BUCKET) - F.pmod(F.xxhash64(tie), F.lit(UNTIMED_BUCKETS))
    return F.coalesce(F.floor(F.unix_seconds(ts) / bucket_seconds).cast("long"), spread.cast("long"))


def session_counters(
    events: DataFrame,
    entity: str,
    ts: str,
    tie: str,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Attach session counters to every event.

    Adds ``prev_ts`` (previous event time of the entity, NULL for its first
    event), ``n_gap`` (gap-rule counter) and ``n_reset`` (reset-rule counter).
    All three are NULL when ``ts`` is NULL.

    ``seed`` optionally carries state from events processed earlier, one row per
    entity with columns ``entity``, ``last_ts`` and ``last_n`` (gap rule); the new
    events are then numbered as if they followed those earlier events. Events
    must all lie after the seed's ``last_ts`` of their entity.

    The plan is stated as one SQL statement (see :data:`COUNTERS_SQL`), which
    Spark analyses once.
    """
    return _counters_frame(COUNTERS_SQL, events, entity, ts, tie, gap_seconds, bucket_seconds, seed)


def _counters_frame(template: str, events: DataFrame, entity: str, ts: str, tie: str,
                    gap_seconds: int, bucket_seconds: int, seed: DataFrame | None) -> DataFrame:
    if bucket_seconds < 1 or gap_seconds < 0:
        raise ValueError("bucket_seconds must be >= 1 and gap_seconds >= 0")
    for name in (entity, ts, tie):
        if name not in events.columns:
            raise ValueError(f"no column {name!r}")
    seed_sql = SEED_SQL.format(entity=entity) if seed is not None else ""
    query = template.format(entity=entity, ts=ts, tie=tie, gap=int(gap_seconds),
                            bucket=int(bucket_seconds), seed_rows=seed_sql,
                            untimed=FIRST_UNTIMED_BUCKET, spread=UNTIMED_BUCKETS)
    frames = {"events": events}
    if seed is not None:
        frames["seed"] = seed
    return events.sparkSession.sql(query, **frames)


# Bucket-row shape of carried-in state: one pseudo bucket (NULL) per entity, ordered first.
SEED_SQL = """
  UNION ALL
  SELECT coalesce(CAST(`{entity}` AS STRING), '') AS _sk_key, `{entity}` IS NULL AS _sk_null,
         CAST(NULL AS BIGINT) AS _sk_bucket, unix_seconds(last_ts) AS _first_sec, last_ts AS _last_ts,
         CAST(0 AS BIGINT) AS _within, CAST(NULL AS BIGINT) AS _reset_within,
         CAST(last_n AS BIGINT) AS _seed_n
  FROM {{seed}}"""

# The four steps of the module docstring: in-bucket window, per-bucket summary,
# carry across buckets, join back.
COUNTERS_CTE = """
WITH base AS (
  SELECT *, coalesce(CAST(`{entity}` AS STRING), '') AS _sk_key, `{entity}` IS NULL AS _sk_null,
         `{ts}` AS _sk_ts, unix_seconds(`{ts}`) AS _sk_sec, CAST(`{tie}` AS STRING) AS _sk_tie,
         coalesce(CAST(floor(unix_seconds(`{ts}`) / {bucket}) AS BIGINT),
                  {untimed} - pmod(xxhash64(CAST(`{tie}` AS STRING)), {spread})) AS _sk_bucket
  FROM {{events}}),
lagged AS (
  SELECT *, _sk_sec - unix_seconds(lag(_sk_ts) OVER w) AS _gap_in, lag(_sk_ts) OVER w AS _prev_in
  FROM base WINDOW w AS (PARTITION BY _sk_key, _sk_null, _sk_bucket ORDER BY _sk_ts, _sk_tie)),
flagged AS (
  SELECT *, coalesce(CAST(_gap_in > {gap} AS BIGINT), 0) AS _brk_in FROM lagged),
counted AS (
  SELECT *, sum(_brk_in) OVER w AS _cum_in
  FROM flagged WINDOW w AS (PARTITION BY _sk_key, _sk_null, _sk_bucket ORDER BY _sk_ts, _sk_tie
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
rows AS (
  SELECT *, max(CASE WHEN _gap_in = 0 THEN _cum_in END) OVER w AS _reset_in
  FROM counted WINDOW w AS (PARTITION BY _sk_key, _sk_null, _sk_bucket ORDER BY _sk_ts, _sk_tie
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
buckets AS (
  SELECT _sk_key, _sk_null, _sk_bucket, min(_sk_sec) AS _first_sec, max(_sk_ts) AS _last_ts,
         sum(_brk_in) AS _within, max(CASE WHEN _gap_in = 0 THEN _cum_in END) AS _reset_within,
         CAST(NULL AS BIGINT) AS _seed_n
  FROM rows WHERE _sk_ts IS NOT NULL GROUP BY _sk_key, _sk_null, _sk_bucket{seed_rows}),
carried_in AS (
  SELECT *, _first_sec - unix_seconds(lag(_last_ts) OVER w) AS _first_gap,
         lag(_last_ts) OVER w AS _prev_last
  FROM buckets WINDOW w AS (PARTITION BY _sk_key, _sk_null ORDER BY _sk_bucket NULLS FIRST)),
breaks AS (
  SELECT *, coalesce(_seed_n, coalesce(CAST(_first_gap > {gap} AS BIGINT), 0)) AS _first_brk
  FROM carried_in),
based AS (
  SELECT *, coalesce(sum(_first_brk + _within) OVER w, 0) + _first_brk AS _base
  FROM breaks WINDOW w AS (PARTITION BY _sk_key, _sk_null ORDER BY _sk_bucket NULLS FIRST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
resets AS (
  SELECT *, CASE WHEN (_prev_last IS NULL OR _first_gap = 0) AND _seed_n IS NULL THEN _base END
            AS _first_reset
  FROM based),
carried AS (
  SELECT _sk_key, _sk_null, _sk_bucket, _prev_last, _base, _first_reset,
         max(greatest(_first_reset, _base + _reset_within)) OVER w AS _prior_reset
  FROM resets WHERE _sk_bucket IS NOT NULL OR _seed_n IS NULL
  WINDOW w AS (PARTITION BY _sk_key, _sk_null ORDER BY _sk_bucket NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

# Row-level counters: the events joined to what their bucket carries in.
COUNTERS_SQL = COUNTERS_CTE + """
SELECT r.* EXCEPT (_sk_key, _sk_null, _sk_ts, _sk_sec, _sk_tie, _sk_bucket, _gap_in, _prev_in,
                   _brk_in, _cum_in, _reset_in),
       CASE WHEN r._sk_ts IS NOT NULL THEN coalesce(r._prev_in, c._prev_last) END AS prev_ts,
       CASE WHEN r._sk_ts IS NOT NULL THEN c._base + r._cum_in END AS n_gap,
       CASE WHEN r._sk_ts IS NOT NULL THEN c._base + r._cum_in
            - greatest(c._prior_reset, c._first_reset, c._base + r._reset_in) END AS n_reset
FROM rows r LEFT JOIN carried c
  ON r._sk_key = c._sk_key AND r._sk_null = c._sk_null AND r._sk_bucket = c._sk_bucket
"""

# Per-entity state after the events (and the seed): time and gap-rule counter of
# the last event, read off the per-bucket table (its last bucket ends at base + breaks).
STATE_SQL = COUNTERS_CTE + """
SELECT CASE WHEN _sk_null THEN NULL ELSE _sk_key END AS `{entity}`,
       max(_last_ts) AS last_ts, max(_base + _within) AS last_n
FROM based GROUP BY _sk_key, _sk_null
"""


def session_state(
    events: DataFrame,
    entity: str,
    ts: str,
    tie: str,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    seed: DataFrame | None = None,
) -> DataFrame:
    """``(entity, last_ts, last_n)`` after ``events`` (and ``seed``), one row per entity.

    This is the ``seed`` for the next events of the same entities. It is read off
    the small per-bucket table, so it needs no pass over the events of its own;
    entities of the seed without new events keep their values.
    """
    return _counters_frame(STATE_SQL, events, entity, ts, tie, gap_seconds, bucket_seconds, seed)


def session_id(entity: Column | str, counter: Column | str) -> Column:
    """``<entity>_<counter>``, or the bare counter for a NULL entity; NULL without a counter."""
    entity = F.col(entity) if isinstance(entity, str) else entity
    counter = F.col(counter) if isinstance(counter, str) else counter
    return F.when(counter.isNotNull(), F.concat_ws("_", entity.cast("string"), counter.cast("string")))


def booking_session_counters(typed_bookings: DataFrame,
                             gap_seconds: int = DEFAULT_GAP_SECONDS,
                             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Typed bookings with ``prev_ts``, ``n_gap`` and ``n_reset`` per booking."""
    return session_counters(typed_bookings, "id_passenger", "ts_date_created", "id",
                            gap_seconds=gap_seconds, bucket_seconds=bucket_seconds)


def booking_sessions(typed_bookings: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                     reset_on_zero_gap: bool = False,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     sort_output: bool = False) -> DataFrame:
    """``(id_booking, id_passenger, id_session)``, one row per booking, repeats included.

    ``reset_on_zero_gap=True`` applies the historical resetting counter.
    ``sort_output=True`` orders the rows by previous booking time, then booking id
    (a range-partitioned global sort); by default the output is unordered.
    """
    counted = booking_session_counters(typed_bookings, gap_seconds, bucket_seconds)
    counter = "n_reset" if reset_on_zero_gap else "n_gap"
    out = counted.select(
        F.col("id").alias("id_booking"),
        "id_passenger",
        session_id("id_passenger", counter).alias("id_session"),
        F.coalesce("prev_ts", "ts_date_created").alias("_previous"),
    )
    if sort_output:
        out = out.orderBy(F.col("_previous").asc_nulls_first(), F.col("id_booking").asc_nulls_first())
    return out.drop("_previous")


def booking_gaps(typed_bookings: DataFrame,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Previous booking time of the same passenger and the whole-second gap in minutes.

    The first booking of a passenger lags to itself (gap 0); bookings without a
    creation time get NULL in both computed columns.
    """
    counted = booking_session_counters(typed_bookings, bucket_seconds=bucket_seconds)
    lag_ts = F.when(F.col("ts_date_created").isNotNull(),
                    F.coalesce("prev_ts", "ts_date_created"))
    return counted.select(
        F.col("id").alias("id_booking"),
        "id_passenger",
        "ts_date_created",
        lag_ts.alias("lag_ts_date_created"),
        ((F.unix_seconds("ts_date_created") - F.unix_seconds(lag_ts)) / F.lit(60.0))
        .alias("diff_min"),
    )


def session_rule_diff(typed_bookings: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Bookings whose session id differs between the gap rule and the resetting rule.

    Both counters come out of one pass, so the rows pair up by construction.
    """
    counted = booking_session_counters(typed_bookings, gap_seconds, bucket_seconds)
    gap_id = session_id("id_passenger", "n_gap")
    reset_id = session_id("id_passenger", "n_reset")
    return (counted
            .select(F.col("id").alias("id_booking"), "id_passenger",
                    gap_id.alias("id_session_gap"), reset_id.alias("id_session_reset"))
            .where(~F.col("id_session_gap").eqNullSafe(F.col("id_session_reset"))))
