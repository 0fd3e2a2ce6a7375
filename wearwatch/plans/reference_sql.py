"""Reference SQL (DuckDB dialect) stating what the detection and feature jobs return.

Each constant computes the same table as the job of the same name, over the input tables
registered as views under their own names. The SQL is deliberately a different formulation
from the Spark jobs: deduplication by window instead of a mergeable aggregate, sensors
unpivoted to long form and joined with their statistics, percentiles by ``quantile_cont``.
The test suite runs both and compares them.
"""

from __future__ import annotations

from wearwatch.schema import MEASURES, SENSORS

_SENSOR_LIST = ", ".join(SENSORS)
_NAN_TO_NULL = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in MEASURES)
_SENSOR_NO = "CAST(substr(sensor, 8) AS INTEGER)"


def _z(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL OR sd IS NULL THEN NULL "
            f"WHEN sd = 0 THEN (CASE WHEN abs({x} - mu) = 0 THEN NULL ELSE 'inf'::DOUBLE END) "
            f"ELSE abs({x} - mu) / sd END")


def _std(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL OR sd IS NULL THEN NULL "
            f"WHEN sd = 0 THEN (CASE WHEN {x} - mu = 0 THEN NULL WHEN {x} - mu > 0 THEN 'inf'::DOUBLE "
            f"ELSE '-inf'::DOUBLE END) ELSE ({x} - mu) / sd END")


def _long(src: str) -> str:
    return (f"(SELECT fd_id, unit, cycle, split, sensor, x FROM (SELECT fd_id, unit, cycle, split, {_SENSOR_LIST} "
            f"FROM {src}) UNPIVOT INCLUDE NULLS (x FOR sensor IN ({_SENSOR_LIST})))")


CLEAN = f"""
_n AS (SELECT unit, cycle, fd_id, split, {_NAN_TO_NULL}, ingested_at FROM readings WHERE cycle IS NOT NULL),
_d AS (SELECT DISTINCT * FROM _n),
_l AS (SELECT *, max(ingested_at) OVER (PARTITION BY unit, cycle) AS _mx,
              count(*) OVER (PARTITION BY unit, cycle, ingested_at) AS _k FROM _d),
clean AS (SELECT * EXCLUDE (_mx, _k) FROM _l WHERE ingested_at = _mx AND _k = 1)"""

SELECTION = f"""
_train_long AS {_long("clean WHERE split = 'train'")},
selection AS (SELECT fd_id, sensor, var_samp(x) AS variance, coalesce(var_samp(x) < 1e-4, false) AS dropped
              FROM _train_long GROUP BY fd_id, sensor),
kept AS (SELECT fd_id, sensor FROM selection WHERE NOT dropped)"""


def healthy(tail: int = 30, name: str = "healthy") -> str:
    return f"""
{name}_last AS (SELECT unit, max(cycle) AS last_cycle FROM clean WHERE split = 'train' GROUP BY unit),
{name} AS (SELECT c.*, l.last_cycle FROM clean c JOIN {name}_last l USING (unit)
           WHERE c.split = 'train' AND c.cycle <= l.last_cycle - {tail})"""


def stats(src: str = "healthy", name: str = "stats") -> str:
    return f"""
{name}_long AS {_long(src)},
{name} AS (SELECT fd_id, sensor, avg(x) AS mu, stddev_samp(x) AS sd, count(x) AS n
           FROM {name}_long JOIN kept USING (fd_id, sensor) GROUP BY fd_id, sensor)"""


def scores(src: str, name: str, smoothing: int = 1, stats_name: str = "stats") -> str:
    """Per row of ``src``: the largest z over kept sensors after a trailing mean of ``smoothing`` rows."""
    x = "x" if smoothing <= 1 else (
        f"avg(x) OVER (PARTITION BY unit, sensor ORDER BY cycle ROWS BETWEEN {smoothing - 1} PRECEDING AND CURRENT ROW)")
    return f"""
{name}_rm AS (SELECT fd_id, unit, cycle, split, sensor, {x} AS x FROM {_long(src)}),
{name} AS (SELECT r.fd_id, r.unit, r.cycle, r.split, max({_z("r.x")}) AS score
           FROM {name}_rm r LEFT JOIN {stats_name} s ON r.fd_id = s.fd_id AND r.sensor = s.sensor
           GROUP BY r.fd_id, r.unit, r.cycle, r.split)"""


def threshold(src: str, name: str, p: float = 0.99) -> str:
    return f"""
{name} AS (SELECT fd_id, count(score) AS n, quantile_cont(score, {p}) AS threshold FROM {src} GROUP BY fd_id)"""


_TRAIN_FLEETS = "_train_fleets AS (SELECT DISTINCT fd_id FROM clean WHERE split = 'train')"
_LABELS = "labels AS (SELECT unit, fd_id, rul, CASE WHEN rul <= 30 THEN 1 ELSE 0 END AS label FROM rul_truth)"

_GAUSS = f"WITH {CLEAN}, {SELECTION}, {healthy()}, {stats()}"
_POINT_THR = f"""{scores('healthy', 'hp')}, {threshold('hp', 'pthr')}"""
_ROLL_THR = f"""{scores('healthy', 'hr', 5)}, {threshold('hr', 'rthr')}"""
_ROLL_UNITS = f"""{scores("clean WHERE split = 'test'", 'tr', 5)},
_u AS (SELECT unit, arg_max(fd_id, cycle) AS fd_id, max(score) AS score FROM tr GROUP BY unit),
units AS (SELECT u.fd_id, u.unit, u.score, r.threshold, coalesce(u.score > r.threshold, false) AS is_anomaly
          FROM _u u LEFT JOIN rthr r USING (fd_id))"""
_EVAL = f"""{_GAUSS}, {_ROLL_THR}, {_ROLL_UNITS}, {_LABELS},
eval AS (SELECT u.fd_id, u.unit, u.score, u.threshold, CAST(u.is_anomaly AS INTEGER) AS prediction, l.label
         FROM units u JOIN labels l USING (unit)),
defaults AS (SELECT l.fd_id, l.unit, coalesce(u.score, 0.0) AS score,
                    CASE WHEN coalesce(u.score, 0.0) > r.threshold THEN 1 ELSE 0 END AS prediction, l.label
             FROM labels l LEFT JOIN units u USING (unit) LEFT JOIN rthr r ON r.fd_id = l.fd_id)"""


def _confusion(src: str, by: str) -> str:
    return f"""SELECT {by}, count(*) AS units,
       count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
       count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
       count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn
FROM {src} GROUP BY {by}"""


def _div(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 OR ({b}) IS NULL THEN 0.0 ELSE ({a}) * 1.0 / ({b}) END)"


CLEAN_READINGS_SQL = f"WITH {CLEAN} SELECT * FROM clean"

SELECT_SENSORS_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, name
FROM (SELECT column_name AS name FROM (DESCRIBE readings) WHERE starts_with(column_name, 'sensor_'))"""

SENSOR_VARIANCE_SQL = f"""WITH {CLEAN}
SELECT fd_id, split, column_name, count(x) AS n, var_samp(x) AS variance
FROM (SELECT fd_id, split, {", ".join(MEASURES)} FROM clean)
     UNPIVOT INCLUDE NULLS (x FOR column_name IN ({", ".join(MEASURES)}))
GROUP BY fd_id, split, column_name"""

DROP_LOW_VARIANCE_SQL = f"WITH {CLEAN}, {SELECTION} SELECT fd_id, sensor, variance, dropped FROM selection"

APPLY_SENSOR_SELECTION_SQL = f"""WITH {CLEAN}, {SELECTION}
SELECT t.fd_id, t.unit, t.cycle, t.sensor, t.x AS value
FROM {_long("clean WHERE split = 'test'")} t JOIN kept k ON k.fd_id = t.fd_id AND k.sensor = t.sensor"""

HEALTHY_CYCLES_SQL = f"WITH {CLEAN}, {healthy()} SELECT fd_id, unit, cycle, last_cycle FROM healthy"

UNIT_LAST_CYCLE_SQL = f"""WITH {CLEAN}
SELECT unit, cycle, split, max(cycle) OVER (PARTITION BY unit) AS last_cycle,
       max(cycle) OVER (PARTITION BY unit) - cycle AS remaining FROM clean"""

DELTA_FEATURES_SQL = f"""WITH {CLEAN}, {SELECTION},
t AS (SELECT fd_id, unit, cycle, sensor,
             coalesce(x - lag(x) OVER (PARTITION BY unit, sensor ORDER BY cycle), 0.0) AS value FROM {_long("clean")})
SELECT t.fd_id, t.unit, t.cycle, 'd_' || t.sensor AS feature, t.value
FROM t JOIN kept k ON k.fd_id = t.fd_id AND k.sensor = t.sensor"""

ROLLING_MEAN_SQL = f"""WITH {CLEAN}, {SELECTION},
t AS (SELECT fd_id, unit, cycle, sensor,
             avg(x) OVER (PARTITION BY unit, sensor ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS value
      FROM {_long("clean")})
SELECT t.fd_id, t.unit, t.cycle, t.sensor, t.value FROM t JOIN kept k ON k.fd_id = t.fd_id AND k.sensor = t.sensor"""

SLIDING_WINDOWS_SQL = f"""WITH {CLEAN}, {healthy()},
w AS (SELECT fd_id, unit, cycle AS end_cycle,
             first_value(cycle) OVER (PARTITION BY unit ORDER BY cycle ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS start_cycle,
             count(*) OVER (PARTITION BY unit ORDER BY cycle ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n
      FROM healthy)
SELECT fd_id, unit, start_cycle, end_cycle, CAST(n AS INTEGER) AS n_rows FROM w WHERE n = 30"""

FEATURE_STATISTICS_SQL = f"""WITH {CLEAN}, {SELECTION}, {healthy()},
hl AS (SELECT fd_id, unit, cycle, sensor, x,
              coalesce(x - lag(x) OVER (PARTITION BY unit, sensor ORDER BY cycle), 0.0) AS dx FROM {_long("healthy")}),
f AS (SELECT h.fd_id, h.sensor AS feature, h.x FROM hl h JOIN kept k USING (fd_id, sensor)
      UNION ALL
      SELECT h.fd_id, 'd_' || h.sensor, h.dx FROM hl h JOIN kept k USING (fd_id, sensor))
SELECT fd_id, feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std FROM f GROUP BY fd_id, feature"""

STANDARDIZE_SQL = f"""{_GAUSS}
SELECT h.fd_id, h.unit, h.cycle, h.sensor AS feature, {_std("h.x")} AS value
FROM {_long("healthy")} h JOIN stats s ON s.fd_id = h.fd_id AND s.sensor = h.sensor"""

PERCENTILE_THRESHOLD_SQL = f"""{_GAUSS}, {_POINT_THR}, {_TRAIN_FLEETS}
SELECT f.fd_id, coalesce(t.n, 0) AS n, t.threshold FROM _train_fleets f LEFT JOIN pthr t USING (fd_id)"""

FIT_GAUSSIAN_DETECTOR_SQL = f"""{_GAUSS}, {_POINT_THR}
SELECT k.fd_id, k.sensor, s.mu, s.sd AS sigma, t.threshold
FROM kept k LEFT JOIN stats s USING (fd_id, sensor) LEFT JOIN pthr t ON t.fd_id = k.fd_id"""

RECALIBRATE_THRESHOLD_SQL = f"""{_GAUSS}, {_POINT_THR}, {_TRAIN_FLEETS},
tl AS (SELECT unit, max(cycle) AS lc FROM clean WHERE split = 'test' GROUP BY unit),
early AS (SELECT c.* FROM clean c JOIN tl USING (unit) WHERE c.split = 'test' AND c.cycle <= tl.lc - 30),
{scores('early', 'es')}, {threshold('es', 'ethr')}
SELECT f.fd_id, coalesce(e.n, 0) AS n, p.threshold AS old_threshold, e.threshold
FROM _train_fleets f LEFT JOIN ethr e USING (fd_id) LEFT JOIN pthr p ON p.fd_id = f.fd_id"""

GAUSSIAN_SCORE_SQL = f"""{_GAUSS}, {scores('clean', 'sc')}
SELECT fd_id, unit, cycle, split, score FROM sc"""

ROLLING_GAUSSIAN_SCORE_SQL = f"""{_GAUSS}, {scores('clean', 'sc', 5)}
SELECT fd_id, unit, cycle, split, score FROM sc"""

FLAG_READINGS_SQL = f"""{_GAUSS}, {_POINT_THR}, {scores("clean WHERE split = 'test'", 'ts')}
SELECT s.fd_id, s.unit, s.cycle, s.score, t.threshold, coalesce(s.score > t.threshold, false) AS is_anomaly
FROM ts s LEFT JOIN pthr t USING (fd_id)"""

FLAG_UNITS_SQL = f"""{_GAUSS}, {_ROLL_THR}, {_ROLL_UNITS}
SELECT fd_id, unit, score, threshold, is_anomaly FROM units"""

UNIT_MAX_SCORE_SQL = f"""{_GAUSS}, {scores('clean', 'sc')}
SELECT arg_max(fd_id, cycle) AS fd_id, unit, arg_max(split, cycle) AS split, max(score) AS score,
       min(cycle) FILTER (WHERE score = (SELECT max(score) FROM sc s2 WHERE s2.unit = sc.unit)) AS cycle
FROM sc GROUP BY unit"""

SCORE_SUMMARY_SQL = f"""{_GAUSS}, {_POINT_THR}, {scores('clean', 'sc')}
SELECT s.fd_id, s.split, count(*) AS rows, min(score) AS min_score, max(score) AS max_score,
       count(*) FILTER (WHERE s.score > t.threshold) AS flagged_rows,
       count(*) FILTER (WHERE s.score IS NULL) AS null_scores
FROM sc s LEFT JOIN pthr t USING (fd_id) GROUP BY s.fd_id, s.split"""

GAUSSIAN_TRAINING_JOB_SQL = f"""{_GAUSS}, {_POINT_THR}, {scores("clean WHERE split = 'train'", 'trs')}
SELECT s.fd_id, count(*) AS train_rows,
       (SELECT count(*) FROM healthy h WHERE h.fd_id = s.fd_id) AS healthy_rows,
       CAST((SELECT count(*) FROM kept k WHERE k.fd_id = s.fd_id) AS INTEGER) AS kept_sensors,
       (SELECT coalesce(list(sensor ORDER BY {_SENSOR_NO}), []) FROM selection d WHERE d.fd_id = s.fd_id AND d.dropped) AS dropped_sensors,
       t.threshold, min(s.score) AS min_score, max(s.score) AS max_score,
       count(*) FILTER (WHERE s.score > t.threshold) AS flagged_rows
FROM trs s LEFT JOIN pthr t USING (fd_id) GROUP BY s.fd_id, t.threshold"""

NEAR_FAILURE_LABELS_SQL = f"WITH {_LABELS} SELECT unit, fd_id, rul, label FROM labels"

ROLLING_GAUSSIAN_EVALUATION_SQL = f"{_EVAL} SELECT fd_id, unit, score, threshold, prediction, label FROM eval"

ALIGN_LABELS_SQL = f"{_EVAL} SELECT fd_id, unit, score, prediction, label FROM eval"

ALIGN_LABELS_DEFAULT_SQL = f"{_EVAL} SELECT fd_id, unit, score, prediction, label FROM defaults"

FLEET_EVALUATION_SQL = f"""{_EVAL}, c AS ({_confusion('eval', 'fd_id')}),
r AS (SELECT *, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall FROM c)
SELECT fd_id, units, tp, fp, fn, tn, precision, recall,
       {_div('2 * precision * recall', 'precision + recall')} AS f1 FROM r"""

CLASSIFICATION_REPORT_SQL = f"""{_EVAL}, c AS ({_confusion('eval', 'fd_id')}),
k AS (SELECT fd_id, units,
             {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0, tn + fp AS s0,
             {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1, tp + fn AS s1,
             {_div('tp + tn', 'units')} AS acc FROM c),
f AS (SELECT *, {_div('2 * p0 * r0', 'p0 + r0')} AS f0, {_div('2 * p1 * r1', 'p1 + r1')} AS f1 FROM k)
SELECT fd_id, 'Normal' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT fd_id, 'Anomalous', p1, r1, f1, s1 FROM f
UNION ALL SELECT fd_id, 'accuracy', NULL, NULL, acc, units FROM f
UNION ALL SELECT fd_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, units FROM f
UNION ALL SELECT fd_id, 'weighted avg', {_div('p0 * s0 + p1 * s1', 'units')}, {_div('r0 * s0 + r1 * s1', 'units')},
                 {_div('f0 * s0 + f1 * s1', 'units')}, units FROM f"""

CLASS_SCORE_DISTRIBUTION_SQL = f"""{_EVAL},
fl AS (SELECT DISTINCT fd_id FROM defaults), cl AS (SELECT * FROM (VALUES (0, 'Normal'), (1, 'Anomalous')) v(label, class_name))
SELECT fl.fd_id, cl.class_name, count(d.unit) AS n, avg(d.score) AS mean_score, max(d.score) AS max_score
FROM fl CROSS JOIN cl LEFT JOIN defaults d ON d.fd_id = fl.fd_id AND d.label = cl.label
GROUP BY fl.fd_id, cl.class_name"""

CLASS_OVERLAP_SQL = f"""{_EVAL},
m AS (SELECT fd_id, max(score) FILTER (WHERE label = 0) AS max_normal FROM defaults GROUP BY fd_id)
SELECT m.fd_id, m.max_normal,
       count(*) FILTER (WHERE d.label = 1 AND d.score < m.max_normal) AS overlapping,
       count(*) FILTER (WHERE d.label = 1) AS anomalous,
       {_div("count(*) FILTER (WHERE d.label = 1 AND d.score < m.max_normal)", "count(*) FILTER (WHERE d.label = 1)")} AS overlap_ratio
FROM m JOIN defaults d USING (fd_id) GROUP BY m.fd_id, m.max_normal"""

THRESHOLD_SWEEP_SQL = f"""{_EVAL},
t AS (SELECT DISTINCT fd_id, score AS threshold FROM eval WHERE score IS NOT NULL),
c AS (SELECT t.fd_id, t.threshold,
             count(*) FILTER (WHERE e.score >= t.threshold AND e.label = 1) AS tp,
             count(*) FILTER (WHERE e.score >= t.threshold AND e.label = 0) AS fp,
             count(*) FILTER (WHERE (e.score < t.threshold OR e.score IS NULL) AND e.label = 1) AS fn,
             count(*) FILTER (WHERE (e.score < t.threshold OR e.score IS NULL) AND e.label = 0) AS tn
      FROM t JOIN eval e USING (fd_id) GROUP BY t.fd_id, t.threshold)
SELECT fd_id, threshold, tp, fp, fn, tn, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall FROM c"""

ALARM_ONSET_SQL = f"""{_GAUSS}, {_ROLL_THR}, {scores("clean WHERE split = 'test'", 'tr', 5)},
u AS (SELECT arg_max(t.fd_id, t.cycle) AS fd_id, t.unit, min(t.cycle) FILTER (WHERE t.score > r.threshold) AS onset_cycle,
             max(t.cycle) AS last_cycle
      FROM tr t LEFT JOIN rthr r USING (fd_id) GROUP BY t.unit)
SELECT u.fd_id, u.unit, u.onset_cycle, u.last_cycle, l.rul, u.last_cycle + l.rul - u.onset_cycle AS warning_cycles
FROM u LEFT JOIN rul_truth l USING (unit)"""

TOP_SENSOR_PER_UNIT_SQL = f"""{_GAUSS},
rm AS (SELECT fd_id, unit, cycle, sensor,
              avg(x) OVER (PARTITION BY unit, sensor ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS x
       FROM {_long("clean WHERE split = 'test'")}),
z AS (SELECT r.fd_id, r.unit, r.cycle, r.sensor, {_z("r.x")} AS z
      FROM rm r JOIN stats s ON s.fd_id = r.fd_id AND s.sensor = r.sensor),
ranked AS (SELECT *, row_number() OVER (PARTITION BY unit ORDER BY z DESC, {_SENSOR_NO} ASC, cycle ASC) AS rn
           FROM z WHERE z IS NOT NULL),
last AS (SELECT unit, arg_max(fd_id, cycle) AS fd_id FROM clean WHERE split = 'test' GROUP BY unit)
SELECT last.fd_id, unit, sensor, cycle, z FROM ranked JOIN last USING (unit) WHERE rn = 1"""

LABEL_COVERAGE_SQL = f"""WITH {CLEAN},
u AS (SELECT unit, arg_max(fd_id, cycle) AS fd_id, bool_or(split = 'test') AS has_test, bool_and(split = 'train') AS all_train
      FROM clean GROUP BY unit),
s AS (SELECT coalesce(u.unit, r.unit) AS unit, coalesce(u.fd_id, r.fd_id) AS fd_id,
             CASE WHEN r.unit IS NOT NULL AND u.unit IS NULL THEN 'no_readings'
                  WHEN r.unit IS NOT NULL AND u.all_train THEN 'train_unit'
                  WHEN r.unit IS NOT NULL AND r.fd_id <> u.fd_id THEN 'fleet_mismatch'
                  WHEN r.unit IS NULL AND u.has_test THEN 'no_label' END AS status
      FROM u FULL OUTER JOIN rul_truth r USING (unit))
SELECT unit, fd_id, status FROM s WHERE status IS NOT NULL"""

DATASET_PROFILE_SQL = f"""WITH {CLEAN}, {SELECTION}, {healthy()},
hu AS (SELECT fd_id, unit, count(*) AS h FROM healthy GROUP BY fd_id, unit),
tu AS (SELECT DISTINCT fd_id, unit FROM clean WHERE split = 'train')
SELECT f.fd_id,
       (SELECT count(*) FROM clean c WHERE c.fd_id = f.fd_id AND c.split = 'train') AS train_rows,
       (SELECT count(*) FROM healthy h WHERE h.fd_id = f.fd_id) AS healthy_rows,
       (SELECT count(*) FROM clean c WHERE c.fd_id = f.fd_id AND c.split = 'test') AS test_rows,
       (SELECT count(DISTINCT unit) FROM clean c WHERE c.fd_id = f.fd_id AND c.split = 'train') AS train_units,
       (SELECT count(DISTINCT unit) FROM clean c WHERE c.fd_id = f.fd_id AND c.split = 'test') AS test_units,
       CAST((SELECT count(*) FROM selection s WHERE s.fd_id = f.fd_id AND NOT s.dropped) AS INTEGER) AS kept_sensors,
       CAST((SELECT count(*) FROM selection s WHERE s.fd_id = f.fd_id AND s.dropped) AS INTEGER) AS dropped_sensors,
       CAST((SELECT coalesce(sum(greatest(coalesce(hu.h, 0) - 29, 0)), 0) FROM tu LEFT JOIN hu USING (fd_id, unit)
             WHERE tu.fd_id = f.fd_id) AS BIGINT) AS windows,
       CAST(2 * (SELECT count(*) FROM selection s WHERE s.fd_id = f.fd_id AND NOT s.dropped) AS INTEGER) AS features
FROM (SELECT DISTINCT fd_id FROM clean WHERE split = 'train') f"""

UNIT_PROFILE_SQL = f"""WITH {CLEAN},
u AS (SELECT unit, arg_max(fd_id, cycle) AS fd_id, arg_max(split, cycle) AS split, count(*) AS rows,
             min(cycle) AS first_cycle, max(cycle) AS last_cycle,
             min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at FROM clean GROUP BY unit)
SELECT u.unit, u.fd_id, u.split, u.rows, u.first_cycle, u.last_cycle,
       u.last_cycle - u.first_cycle + 1 - u.rows AS missing_cycles,
       CASE WHEN u.split = 'train' THEN (SELECT count(*) FROM clean c WHERE c.unit = u.unit AND c.cycle <= u.last_cycle - 30) END AS healthy_rows,
       greatest(u.rows - 29, 0) AS windows, u.first_ingested_at, u.last_ingested_at
FROM u"""

READING_QUALITY_SQL = f"""WITH
g AS (SELECT DISTINCT fd_id, split FROM readings),
d AS (SELECT DISTINCT * FROM readings),
late AS (SELECT r.fd_id, r.split, count(*) AS late_rows FROM readings r
         WHERE r.cycle IS NOT NULL AND EXISTS (SELECT 1 FROM readings q WHERE q.unit = r.unit AND q.cycle > r.cycle
                                                AND q.ingested_at < r.ingested_at)
         GROUP BY r.fd_id, r.split),
gaps AS (SELECT fd_id, split, sum(max_c - min_c + 1 - nd) AS gap_cycles FROM
         (SELECT fd_id, split, unit, max(cycle) AS max_c, min(cycle) AS min_c, count(DISTINCT cycle) AS nd
          FROM readings WHERE cycle IS NOT NULL GROUP BY fd_id, split, unit) GROUP BY fd_id, split),
conf AS (SELECT fd_id, split, count(*) AS conflict_keys FROM
         (SELECT fd_id, split, unit, cycle FROM d GROUP BY fd_id, split, unit, cycle HAVING count(*) >= 2) GROUP BY fd_id, split),
base AS (SELECT fd_id, split, count(*) AS rows, count(*) FILTER (WHERE cycle IS NULL) AS null_cycle_rows,
                {" + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in MEASURES)} AS null_cells,
                {" + ".join(f"count(*) FILTER (WHERE isnan({c}))" for c in MEASURES)} AS nan_cells
         FROM readings GROUP BY fd_id, split),
dc AS (SELECT fd_id, split, count(*) AS distinct_rows FROM d GROUP BY fd_id, split)
SELECT b.fd_id, b.split, b.rows, b.rows - dc.distinct_rows AS replay_rows, coalesce(conf.conflict_keys, 0) AS conflict_keys,
       b.null_cycle_rows, b.null_cells, b.nan_cells, coalesce(late.late_rows, 0) AS late_rows,
       coalesce(gaps.gap_cycles, 0) AS gap_cycles
FROM base b JOIN dc USING (fd_id, split) LEFT JOIN conf USING (fd_id, split) LEFT JOIN late USING (fd_id, split)
LEFT JOIN gaps USING (fd_id, split)"""


def _sweep_sql() -> str:
    tails, smooth, pcts = (20, 30, 40), (1, 5, 10), (95.0, 99.0, 99.9)
    parts = [CLEAN, SELECTION, _LABELS]
    for t in tails:
        parts.append(healthy(t, f"h{t}"))
        parts.append(stats(f"h{t}", f"st{t}"))
        for k in smooth:
            parts.append(scores(f"h{t}", f"hs{t}_{k}", k, f"st{t}"))
            parts.append(scores("clean WHERE split = 'test'", f"ts{t}_{k}", k, f"st{t}"))
    thr = " UNION ALL ".join(
        f"SELECT fd_id, {t} AS tail_cycles, {k} AS smoothing, {p!r}::DOUBLE AS percentile, "
        f"quantile_cont(score, {p / 100!r}) AS threshold FROM hs{t}_{k} GROUP BY fd_id"
        for t in tails for k in smooth for p in pcts)
    units = " UNION ALL ".join(
        f"SELECT arg_max(fd_id, cycle) AS fd_id, unit, {t} AS tail_cycles, {k} AS smoothing, max(score) AS score "
        f"FROM ts{t}_{k} GROUP BY unit"
        for t in tails for k in smooth)
    grid = "(VALUES " + ", ".join(f"({p!r}::DOUBLE)" for p in pcts) + ") g(percentile)"
    return f"""WITH {", ".join(parts)},
thr AS ({thr}),
u AS ({units}),
e AS (SELECT u.fd_id, u.tail_cycles, u.smoothing, g.percentile, t.threshold, l.label,
             CASE WHEN u.score > t.threshold THEN 1 ELSE 0 END AS prediction
      FROM u JOIN labels l USING (unit) CROSS JOIN {grid}
      LEFT JOIN thr t ON t.fd_id = u.fd_id AND t.tail_cycles = u.tail_cycles AND t.smoothing = u.smoothing
                     AND t.percentile = g.percentile),
c AS (SELECT fd_id, tail_cycles, smoothing, percentile, any_value(threshold) AS threshold,
             count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
             count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
             count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
             count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn
      FROM e GROUP BY fd_id, tail_cycles, smoothing, percentile),
r AS (SELECT *, {_div('tp', 'tp + fp')} AS pr, {_div('tp', 'tp + fn')} AS re FROM c)
SELECT fd_id, CAST(tail_cycles AS INTEGER) AS tail_cycles, CAST(smoothing AS INTEGER) AS smoothing, percentile,
       threshold, tp, fp, fn, tn, {_div('2 * pr * re', 'pr + re')} AS f1 FROM r"""


DETECTOR_SWEEP_SQL = _sweep_sql()

CROSS_FLEET_EVALUATION_SQL = f"""{_GAUSS}, {_ROLL_THR}, {_LABELS},
rm AS (SELECT fd_id, unit, cycle, sensor,
              avg(x) OVER (PARTITION BY unit, sensor ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS x
       FROM {_long("clean WHERE split = 'test'")}),
src AS (SELECT DISTINCT fd_id AS source_fd FROM healthy),
sc AS (SELECT s.source_fd, r.fd_id, r.unit, r.cycle, max({_z("r.x")}) AS score
       FROM rm r CROSS JOIN src s LEFT JOIN stats ON stats.fd_id = s.source_fd AND stats.sensor = r.sensor
       GROUP BY s.source_fd, r.fd_id, r.unit, r.cycle),
u AS (SELECT sc.source_fd, arg_max(sc.fd_id, sc.cycle) AS fd_id, sc.unit, max(sc.score) AS score FROM sc GROUP BY sc.source_fd, sc.unit),
e AS (SELECT u.source_fd, u.fd_id, l.label, CASE WHEN u.score > t.threshold THEN 1 ELSE 0 END AS prediction
      FROM u JOIN labels l USING (unit) LEFT JOIN rthr t ON t.fd_id = u.source_fd),
c AS ({_confusion('e', 'source_fd, fd_id')}),
r AS (SELECT *, {_div('tp', 'tp + fp')} AS pr, {_div('tp', 'tp + fn')} AS re FROM c)
SELECT CAST(source_fd AS INTEGER) AS source_fd, fd_id AS target_fd, units, tp, fp, fn, tn,
       {_div('2 * pr * re', 'pr + re')} AS f1 FROM r"""


_TOKENS = r"regexp_extract_all(line, '[^ \t\r\n\x0B\f]+')"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _cell(i: int, kind: str) -> str:
    t = f"tok[{i + 1}]"
    if kind == "long":
        return f"CAST({t} AS BIGINT)"
    return f"CASE WHEN lower({t}) = 'nan' THEN NULL ELSE CAST({t} AS DOUBLE) END"


READ_TELEMETRY_SQL = f"""WITH
l AS (SELECT DISTINCT ON (file, line_no) file, line_no, line, {_TOKENS} AS tok FROM raw_lines
      WHERE regexp_extract(file, '([^/]*)$', 1) LIKE 'train\\_%' ESCAPE '\\'
         OR regexp_extract(file, '([^/]*)$', 1) LIKE 'test\\_%' ESCAPE '\\'),
v AS (SELECT * FROM l WHERE len(tok) BETWEEN 2 AND 26
        AND regexp_full_match(tok[1], '[0-9]+') AND regexp_full_match(tok[2], '[0-9]+')
        AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL
        AND len(list_filter(tok[3:], lambda t: NOT (regexp_matches(t, {_NUM}) OR lower(t) = 'nan'))) = 0)
SELECT file, line_no, CAST(regexp_extract(file, '([0-9])\\.txt$', 1) AS INTEGER) AS fd_id,
       CASE WHEN regexp_extract(file, '([^/]*)$', 1) LIKE 'train%' THEN 'train' ELSE 'test' END AS split,
       {", ".join(f"{_cell(i, 'long' if i < 2 else 'double')} AS {n}" for i, n in enumerate(["unit", "cycle", *MEASURES]))}
FROM v"""

READ_RUL_LABELS_SQL = f"""WITH
l AS (SELECT DISTINCT ON (file, line_no) file, line_no, {_TOKENS} AS tok FROM raw_lines
      WHERE regexp_extract(file, '([^/]*)$', 1) LIKE 'RUL\\_%' ESCAPE '\\'),
n AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY line_no) AS unit FROM l WHERE len(tok) > 0)
SELECT file, CAST(regexp_extract(file, '([0-9])\\.txt$', 1) AS INTEGER) AS fd_id, CAST(unit AS BIGINT) AS unit,
       CAST(tok[1] AS BIGINT) AS rul
FROM n WHERE len(tok) = 1 AND regexp_full_match(tok[1], '[0-9]+') AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL"""

_FEATURE_POS = "CAST(substr(h.sensor, 8) AS INTEGER)"

PREPARE_TRAINING_WINDOWS_SQL = f"""WITH {CLEAN}, {SELECTION}, {healthy()},
hl AS (SELECT fd_id, unit, cycle, sensor, x,
              coalesce(x - lag(x) OVER (PARTITION BY unit, sensor ORDER BY cycle), 0.0) AS dx FROM {_long("healthy")}),
f AS (SELECT h.fd_id, h.unit, h.cycle, h.sensor AS feature, {_FEATURE_POS} AS pos, h.x
      FROM hl h JOIN kept k USING (fd_id, sensor)
      UNION ALL
      SELECT h.fd_id, h.unit, h.cycle, 'd_' || h.sensor, 100 + {_FEATURE_POS}, h.dx
      FROM hl h JOIN kept k USING (fd_id, sensor)),
fs AS (SELECT fd_id, feature, avg(x) AS mu, stddev_samp(x) AS sd FROM f GROUP BY fd_id, feature),
z AS (SELECT f.fd_id, f.unit, f.cycle, f.pos, {_std("f.x")} AS v FROM f JOIN fs USING (fd_id, feature)),
r AS (SELECT fd_id, unit, cycle, list(v ORDER BY pos) AS vec, bool_or(v IS NULL) AS gap
      FROM z GROUP BY fd_id, unit, cycle),
w AS (SELECT fd_id, unit, cycle AS end_cycle, first_value(cycle) OVER win AS start_cycle,
             list(vec ORDER BY cycle) OVER win AS "window", count(*) OVER win AS n,
             sum(CAST(gap AS INTEGER)) OVER win AS gaps
      FROM r WINDOW win AS (PARTITION BY unit ORDER BY cycle ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT fd_id, unit, start_cycle, end_cycle, "window" FROM w WHERE n = 30 AND gaps = 0"""
