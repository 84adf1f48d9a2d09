"""Reference SQL (DuckDB dialect) stating what the score jobs return."""

from __future__ import annotations

from agroweather.plans.daily_sql import LABELED_CTES
from agroweather.plans.feed_sql import USABLE_FEED_CTES

_LATEST = """latest AS (
  SELECT model, date, latitude, longitude, score_id, run_id, planting_prob, irrigation_prob, scored_at
  FROM (SELECT *, row_number() OVER (PARTITION BY model, date, latitude, longitude
                                     ORDER BY scored_at DESC, score_id DESC) AS rn FROM day_scores)
  WHERE rn = 1)"""
_RECS = f"""{_LATEST},
recs AS (
  SELECT model, date, latitude, longitude, planting_prob, irrigation_prob,
    CASE WHEN planting_prob >= 0.6 AND NOT isnan(planting_prob) THEN 'Consider planting this week' ELSE 'Hold' END
      AS planting_recommendation,
    CASE WHEN irrigation_prob >= 0.6 AND NOT isnan(irrigation_prob) THEN 'Plan irrigation soon' ELSE 'No action' END
      AS irrigation_recommendation
  FROM latest)"""
_PLANT_SUMMARY = """SELECT model, latitude, longitude, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS num_days, max(planting_prob) AS max_prob
FROM recs WHERE planting_recommendation = 'Consider planting this week' GROUP BY model, latitude, longitude"""
_IRRIG_SUMMARY = """SELECT model, latitude, longitude, min(date) AS first_alert, max(date) AS last_alert,
       count(DISTINCT date) AS alerts, max(irrigation_prob) AS max_prob
FROM recs WHERE irrigation_recommendation = 'Plan irrigation soon' GROUP BY model, latitude, longitude"""
_JOINED = f"""{LABELED_CTES},
{_LATEST},
joined AS (
  SELECT s.model, s.date, s.latitude, s.longitude, s.planting_prob, s.irrigation_prob,
         l.planting_window, l.irrigation_flag
  FROM latest s JOIN labeled l ON s.date = l.date AND s.latitude = l.latitude AND s.longitude = l.longitude),
pairs AS (
  SELECT model, date, latitude, longitude, 'planting_window' AS label, planting_prob AS prob, planting_window AS y FROM joined
  UNION ALL
  SELECT model, date, latitude, longitude, 'irrigation_flag', irrigation_prob, irrigation_flag FROM joined)"""


def _auc(groups: str, source: str = "pairs") -> str:
    """Exact AUC per group: positives times (lower negatives + half the equal ones)."""
    return f"""counts AS (
  SELECT {groups}, prob, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM {source} WHERE prob IS NOT NULL AND NOT isnan(prob) GROUP BY {groups}, prob),
below AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {groups} ORDER BY prob
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM counts),
auc AS (
  SELECT {groups}, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
  FROM below GROUP BY {groups})"""


LATEST_SCORES_PER_DAY_SQL = f"WITH {_LATEST}\nSELECT * FROM latest"
RECOMMEND_ACTIONS_SQL = f"WITH {_RECS}\nSELECT * FROM recs"
PLANTING_ACTION_DAYS_SQL = f"WITH {_RECS}\nSELECT * FROM recs WHERE planting_recommendation = 'Consider planting this week'"
IRRIGATION_ACTION_DAYS_SQL = f"WITH {_RECS}\nSELECT * FROM recs WHERE irrigation_recommendation = 'Plan irrigation soon'"
PLANTING_SUMMARY_SQL = f"WITH {_RECS}\n{_PLANT_SUMMARY}"
IRRIGATION_SUMMARY_SQL = f"WITH {_RECS}\n{_IRRIG_SUMMARY}"
ANALYZE_RECOMMENDATIONS_SQL = f"""WITH {_RECS},
p AS ({_PLANT_SUMMARY}),
i AS ({_IRRIG_SUMMARY})
SELECT 'planting' AS task, model, latitude, longitude, first_date AS first_day, last_date AS last_day,
       num_days AS days, max_prob FROM p
UNION ALL
SELECT 'irrigation', model, latitude, longitude, first_alert, last_alert, alerts, max_prob FROM i
"""
RECOMMENDATION_COUNTS_SQL = f"""WITH {_RECS}
SELECT model, 'planting' AS task, planting_recommendation AS recommendation, count(*) AS days FROM recs GROUP BY ALL
UNION ALL
SELECT model, 'irrigation', irrigation_recommendation, count(*) FROM recs GROUP BY ALL
"""
LATEST_DAYS_PER_SITE_SQL = f"""WITH {_RECS}
SELECT model, latitude, longitude, CAST(recency AS INTEGER) AS recency, date, planting_prob, irrigation_prob,
       planting_recommendation, irrigation_recommendation
FROM (SELECT *, row_number() OVER (PARTITION BY model, latitude, longitude ORDER BY date DESC) AS recency FROM recs)
WHERE recency <= 5
"""
TOP_PROBABILITY_DAYS_SQL = f"""WITH {_LATEST},
long AS (
  SELECT model, 'planting' AS task, date, latitude, longitude, planting_prob AS prob FROM latest
  UNION ALL
  SELECT model, 'irrigation', date, latitude, longitude, irrigation_prob FROM latest)
SELECT model, task, CAST(rank AS INTEGER) AS rank, date, latitude, longitude, prob
FROM (SELECT *, row_number() OVER (PARTITION BY model, task ORDER BY prob DESC, latitude, longitude, date) AS rank
      FROM long WHERE prob IS NOT NULL AND NOT isnan(prob))
WHERE rank <= 10
"""
MONTHLY_MEAN_PROBS_SQL = f"""WITH {_LATEST}
SELECT model, CAST(month(date) AS INTEGER) AS month, count(*) AS rows,
  round_even(avg(planting_prob) FILTER (WHERE NOT isnan(planting_prob)), 3) AS planting_mean,
  round_even(avg(irrigation_prob) FILTER (WHERE NOT isnan(irrigation_prob)), 3) AS irrigation_mean
FROM latest GROUP BY model, month(date)
"""
JOIN_SCORES_LABELS_SQL = f"{_JOINED}\nSELECT * FROM joined"
THRESHOLD_F1_CURVE_SQL = f"""{_JOINED},
steps AS (SELECT CAST(i AS INTEGER) AS step, 0.3::DOUBLE + i * 0.02::DOUBLE AS threshold FROM range(26) t(i)),
counts AS (
  SELECT p.model, p.label, s.step, s.threshold,
    count(*) FILTER (WHERE p.prob >= s.threshold AND NOT isnan(p.prob) AND p.y = 1) AS tp,
    count(*) FILTER (WHERE p.prob >= s.threshold AND NOT isnan(p.prob) AND p.y = 0) AS fp,
    count(*) FILTER (WHERE NOT (coalesce(p.prob >= s.threshold AND NOT isnan(p.prob), false)) AND p.y = 1) AS fn
  FROM pairs p, steps s GROUP BY ALL)
SELECT model, label, step, threshold, tp, fp, fn,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM counts
"""
TUNE_THRESHOLDS_SQL = f"""WITH curve AS ({THRESHOLD_F1_CURVE_SQL})
SELECT model, label, threshold, f1 FROM curve
QUALIFY row_number() OVER (PARTITION BY model, label ORDER BY f1 DESC, threshold) = 1
"""
F1_AT_THRESHOLD_SQL = f"""{_JOINED},
c AS (
  SELECT model, label,
    count(*) FILTER (WHERE prob >= 0.5 AND NOT isnan(prob) AND y = 1) AS tp,
    count(*) FILTER (WHERE prob >= 0.5 AND NOT isnan(prob) AND y = 0) AS fp,
    count(*) FILTER (WHERE NOT coalesce(prob >= 0.5 AND NOT isnan(prob), false) AND y = 1) AS fn,
    count(*) FILTER (WHERE NOT coalesce(prob >= 0.5 AND NOT isnan(prob), false) AND y = 0) AS tn
  FROM pairs GROUP BY ALL)
SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM c
"""
ROC_AUC_SQL = f"""{_JOINED},
{_auc("model, label")}
SELECT * FROM auc
"""
ROC_AUC_BY_SITE_SQL = f"""{_JOINED},
{_auc("model, label, latitude, longitude")}
SELECT * FROM auc
"""
ACTION_EPISODES_SQL = f"""WITH {_RECS},
acts AS (
  SELECT 'planting' AS task, model, latitude, longitude, date, planting_prob AS prob FROM recs
  WHERE planting_recommendation = 'Consider planting this week'
  UNION ALL
  SELECT 'irrigation', model, latitude, longitude, date, irrigation_prob FROM recs
  WHERE irrigation_recommendation = 'Plan irrigation soon'),
starts AS (
  SELECT *, CASE WHEN date = lag(date) OVER w + INTERVAL 1 DAY THEN 0 ELSE 1 END AS opens
  FROM acts WINDOW w AS (PARTITION BY task, model, latitude, longitude ORDER BY date)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY task, model, latitude, longitude ORDER BY date) AS episode FROM starts)
SELECT task, model, latitude, longitude, min(date) AS first_day, max(date) AS last_day,
       CAST(count(*) AS INTEGER) AS days, max(prob) AS max_prob
FROM numbered GROUP BY task, model, latitude, longitude, episode
"""
RECOMMENDATION_STABILITY_SQL = """WITH runs AS (
  SELECT *, coalesce(planting_prob >= 0.6 AND NOT isnan(planting_prob), false) AS plant,
         coalesce(irrigation_prob >= 0.6 AND NOT isnan(irrigation_prob), false) AS irrigate
  FROM day_scores
  QUALIFY row_number() OVER (PARTITION BY model, date, latitude, longitude, run_id
                             ORDER BY scored_at DESC, score_id DESC) = 1),
flips AS (
  SELECT *, plant <> lag(plant) OVER w AS p, irrigate <> lag(irrigate) OVER w AS i
  FROM runs WINDOW w AS (PARTITION BY model, date, latitude, longitude ORDER BY scored_at, score_id))
SELECT model, date, latitude, longitude, count(*) AS runs,
       count(*) FILTER (WHERE p) AS planting_flips, count(*) FILTER (WHERE i) AS irrigation_flips
FROM flips GROUP BY model, date, latitude, longitude
"""
WEEKLY_GRID_ADVISORY_SQL = f"""WITH {_RECS},
sites AS (
  SELECT DISTINCT grid_id, latitude, longitude
  FROM (SELECT grid_id, unnest(latitudes) AS latitude, longitudes FROM site_grids), unnest(longitudes) AS l(longitude))
SELECT g.grid_id, g.grid_name, r.model, CAST(date_trunc('week', r.date) AS DATE) AS week_start,
       (SELECT count(*) FROM sites a WHERE a.grid_id = g.grid_id) AS sites,
       count(DISTINCT (s.latitude, s.longitude)) AS scored_sites,
       count(DISTINCT (s.latitude, s.longitude))
         FILTER (WHERE planting_recommendation = 'Consider planting this week') AS planting_sites,
       count(DISTINCT (s.latitude, s.longitude))
         FILTER (WHERE irrigation_recommendation = 'Plan irrigation soon') AS irrigation_sites
FROM site_grids g JOIN sites s ON s.grid_id = g.grid_id
JOIN recs r ON r.latitude = s.latitude AND r.longitude = s.longitude
GROUP BY g.grid_id, g.grid_name, r.model, week_start
"""
MARK_STALE_SCORES_SQL = f"""WITH {USABLE_FEED_CTES},
{_LATEST},
known AS (
  SELECT s.score_id, u.date, u.parameter, max(u.received_at) AS received_at,
         arg_max(u.value, (u.received_at, u.record_id)) AS value,
         arg_max(u.value, (u.received_at, u.record_id)) FILTER (WHERE u.received_at <= s.scored_at) AS value_then
  FROM latest s JOIN usable u ON u.latitude = s.latitude AND u.longitude = s.longitude
    AND u.date BETWEEN s.date - INTERVAL 29 DAY AND s.date
  GROUP BY s.score_id, u.date, u.parameter),
changed AS (
  SELECT score_id, count(*) AS changed_values, max(received_at) AS last_received_at
  FROM known WHERE value_then IS DISTINCT FROM value GROUP BY score_id)
SELECT model, date, latitude, longitude, score_id, scored_at, coalesce(changed_values, 0) AS changed_values,
       last_received_at
FROM latest LEFT JOIN changed USING (score_id)
"""
RELIABILITY_REPORT_SQL = f"""{_JOINED}
SELECT model, label, CAST(least(9, len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[],
         lambda b: prob >= b))) AS INTEGER) AS band,
       count(*) AS rows, avg(prob) AS mean_prob, avg(y) AS observed, avg((prob - y) * (prob - y)) AS squared_error
FROM pairs WHERE prob >= 0 AND prob <= 1 GROUP BY ALL
"""
BACKTEST_TUNED_THRESHOLDS_SQL = f"""{_JOINED},
years AS (
  SELECT model, year, row_number() OVER (PARTITION BY model ORDER BY year) AS place
  FROM (SELECT DISTINCT model, year(date) AS year FROM pairs)),
folds AS (
  SELECT a.model, a.year AS first_test_year, b.year AS last_test_year
  FROM years a JOIN years b ON b.model = a.model AND b.place = a.place + 1 WHERE a.place > 2),
sides AS (
  SELECT p.model, p.label, f.first_test_year, year(p.date) < f.first_test_year AS train, p.y,
         CASE WHEN NOT isnan(p.prob) THEN p.prob END AS prob
  FROM pairs p JOIN folds f ON f.model = p.model AND year(p.date) <= f.last_test_year),
used AS (
  SELECT model, label, first_test_year, count(*) FILTER (WHERE NOT train) AS test_rows FROM sides GROUP BY ALL
  HAVING count(DISTINCT y) FILTER (WHERE train) = 2 AND count(DISTINCT y) FILTER (WHERE NOT train) = 2),
steps AS (SELECT 0.3::DOUBLE + i * 0.02::DOUBLE AS threshold FROM range(26) t(i) UNION SELECT 0.6::DOUBLE),
f1 AS (
  SELECT model, label, first_test_year, train, threshold,
    coalesce(2.0 * count(*) FILTER (WHERE prob >= threshold AND y = 1)
      / nullif(count(*) FILTER (WHERE prob >= threshold) + count(*) FILTER (WHERE y = 1), 0), 0.0) AS f1
  FROM sides, steps GROUP BY ALL),
best AS (
  SELECT * FROM f1 WHERE train
  QUALIFY row_number() OVER (PARTITION BY model, label, first_test_year ORDER BY f1 DESC, threshold) = 1)
SELECT u.model, u.label, CAST(u.first_test_year AS INTEGER) AS first_test_year, b.threshold, u.test_rows,
       t.f1 AS f1_tuned, x.f1 AS f1_fixed
FROM used u JOIN best b USING (model, label, first_test_year)
JOIN f1 t ON t.model = u.model AND t.label = u.label AND t.first_test_year = u.first_test_year
  AND NOT t.train AND t.threshold = b.threshold
JOIN f1 x ON x.model = u.model AND x.label = u.label AND x.first_test_year = u.first_test_year
  AND NOT x.train AND x.threshold = 0.6::DOUBLE
"""

ORACLE_SQL = {
    "action_episodes": ACTION_EPISODES_SQL,
    "recommendation_stability": RECOMMENDATION_STABILITY_SQL,
    "weekly_grid_advisory": WEEKLY_GRID_ADVISORY_SQL,
    "mark_stale_scores": MARK_STALE_SCORES_SQL,
    "reliability_report": RELIABILITY_REPORT_SQL,
    "backtest_tuned_thresholds": BACKTEST_TUNED_THRESHOLDS_SQL,
    "latest_scores_per_day": LATEST_SCORES_PER_DAY_SQL,
    "recommend_actions": RECOMMEND_ACTIONS_SQL,
    "planting_action_days": PLANTING_ACTION_DAYS_SQL,
    "irrigation_action_days": IRRIGATION_ACTION_DAYS_SQL,
    "planting_summary": PLANTING_SUMMARY_SQL,
    "irrigation_summary": IRRIGATION_SUMMARY_SQL,
    "analyze_recommendations": ANALYZE_RECOMMENDATIONS_SQL,
    "recommendation_counts": RECOMMENDATION_COUNTS_SQL,
    "latest_days_per_site": LATEST_DAYS_PER_SITE_SQL,
    "top_probability_days": TOP_PROBABILITY_DAYS_SQL,
    "monthly_mean_probs": MONTHLY_MEAN_PROBS_SQL,
    "join_scores_labels": JOIN_SCORES_LABELS_SQL,
    "threshold_f1_curve": THRESHOLD_F1_CURVE_SQL,
    "tune_thresholds": TUNE_THRESHOLDS_SQL,
    "f1_at_threshold": F1_AT_THRESHOLD_SQL,
    "roc_auc": ROC_AUC_SQL,
    "roc_auc_by_site": ROC_AUC_BY_SITE_SQL,
}
