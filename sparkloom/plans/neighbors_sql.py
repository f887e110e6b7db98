"""DuckDB statements that state what the neighbour jobs return, used as test oracles."""

from sparkloom.plans.samples import CLEAN_LABELLED_CTE

_PAIRS = f"""WITH {CLEAN_LABELLED_CTE},
q AS (SELECT sample_id AS query_id, dataset, features AS a, label FROM split WHERE is_test),
t AS (SELECT sample_id AS neighbor_id, dataset, features AS b, label AS neighbor_label
      FROM split WHERE NOT is_test),
p AS (SELECT query_id, neighbor_id, dataset, label, neighbor_label,
             list_sum(list_transform(generate_series(1, len(a)), lambda i: abs(a[i] - b[i]))) AS manhattan,
             sqrt(list_sum(list_transform(generate_series(1, len(a)), lambda i: (a[i] - b[i]) * (a[i] - b[i])))) AS euclidean,
             list_max(list_transform(generate_series(1, len(a)), lambda i: abs(a[i] - b[i]))) AS chebyshev,
             CASE WHEN list_sum(list_transform(a, lambda x: x * x)) > 0
                   AND list_sum(list_transform(b, lambda x: x * x)) > 0
                  THEN 1 - list_sum(list_transform(generate_series(1, len(a)), lambda i: a[i] * b[i]))
                       / (sqrt(list_sum(list_transform(a, lambda x: x * x)))
                          * sqrt(list_sum(list_transform(b, lambda x: x * x)))) END AS cosine
      FROM q JOIN t USING (dataset))"""

PAIRWISE_DISTANCES_SQL = f"""{_PAIRS}
SELECT query_id, neighbor_id, dataset, manhattan, euclidean, chebyshev, cosine FROM p"""

_NEAREST = f"""{_PAIRS},
l AS (SELECT query_id, dataset, label, neighbor_id, neighbor_label, m.metric, m.distance
      FROM (SELECT *, unnest([{{'metric': 'manhattan', 'distance': manhattan}},
                              {{'metric': 'euclidean', 'distance': euclidean}},
                              {{'metric': 'chebyshev', 'distance': chebyshev}},
                              {{'metric': 'cosine', 'distance': cosine}}]) AS m FROM p)
      WHERE m.distance IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY metric, query_id
                                   ORDER BY distance, neighbor_label, neighbor_id) AS rank FROM l),
nn AS (SELECT * FROM r WHERE rank <= 5),
v AS (SELECT metric, query_id, dataset, label, neighbor_label, count(*)::BIGINT AS votes
      FROM nn GROUP BY ALL),
c AS (SELECT metric, query_id, dataset, label,
             arg_min(neighbor_label, (-votes, neighbor_label)) AS prediction,
             CASE WHEN coalesce(sum(votes) FILTER (WHERE neighbor_label = label), 0) >= max(votes)
                  THEN 1 ELSE 0 END AS hit
      FROM v GROUP BY ALL)"""

NEAREST_NEIGHBORS_SQL = f"""{_NEAREST}
SELECT metric, query_id, rank::INT AS rank, neighbor_id, neighbor_label, distance FROM nn"""

NEIGHBOR_VOTES_SQL = f"""{_NEAREST}
SELECT metric, query_id, neighbor_label, votes FROM v"""

KNN_CLASSIFY_SQL = f"""{_NEAREST}
SELECT metric, query_id, dataset, label, prediction, hit FROM c"""

KNN_CONFUSION_SQL = f"""{_NEAREST}
SELECT dataset, metric, label, prediction, count(*)::BIGINT AS n FROM c GROUP BY ALL"""

KNN_EVALUATE_SQL = f"""{_NEAREST},
sizes AS (SELECT dataset, count(*) FILTER (WHERE is_test)::BIGINT AS test_rows,
                 count(*) FILTER (WHERE NOT is_test)::BIGINT AS train_rows FROM split GROUP BY dataset),
grid AS (SELECT dataset, unnest(['manhattan', 'euclidean', 'chebyshev', 'cosine']) AS metric,
                test_rows, train_rows FROM sizes),
s AS (SELECT dataset, metric, avg(hit) AS score, avg((prediction = label)::INT::DOUBLE) AS accuracy
      FROM c GROUP BY ALL)
SELECT g.dataset, g.metric, 5 AS k, (w.width + 1)::INT AS num_fields, test_rows, train_rows,
       score, accuracy
FROM grid g JOIN widths w USING (dataset) LEFT JOIN s USING (dataset, metric)"""

# The same evaluation on features z-scored per dataset and position before the split.
_SCALED_CTE = """
sx AS (SELECT sample_id, dataset, label, unnest(generate_series(1, len(features))) AS pos,
              unnest(features) AS v FROM labelled),
ss AS (SELECT dataset, pos, avg(v) AS m, stddev_pop(v) AS sd FROM sx GROUP BY dataset, pos),
scaled AS (SELECT sample_id, dataset, label,
                  list(CASE WHEN sd > 0 THEN (v - m) / sd ELSE 0.0 END ORDER BY pos) AS features
           FROM sx JOIN ss USING (dataset, pos) GROUP BY sample_id, dataset, label),
split_scaled AS (SELECT *, (('0x' || substr(md5('10:' || sample_id), 1, 8))::UBIGINT % 100) < 30 AS is_test
                 FROM scaled)"""


def _on_scaled(sql: str) -> str:
    import re

    head = f"WITH {CLEAN_LABELLED_CTE},"
    rest = sql[len(head):]
    return f"{head}{_SCALED_CTE},{re.sub(r'FROM split\b', 'FROM split_scaled', rest)}"


KNN_EVALUATE_SCALED_SQL = _on_scaled(KNN_EVALUATE_SQL)

KNN_K_SWEEP_SQL = f"""{_PAIRS},
l AS (SELECT query_id, dataset, label, neighbor_id, neighbor_label, m.metric, m.distance
      FROM (SELECT *, unnest([{{'metric': 'manhattan', 'distance': manhattan}},
                              {{'metric': 'euclidean', 'distance': euclidean}},
                              {{'metric': 'chebyshev', 'distance': chebyshev}},
                              {{'metric': 'cosine', 'distance': cosine}}]) AS m FROM p)
      WHERE m.distance IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY metric, query_id
                                   ORDER BY distance, neighbor_label, neighbor_id) AS rank FROM l),
kk AS (SELECT unnest(generate_series(1, 15)) AS k),
v AS (SELECT metric, query_id, dataset, label, k, neighbor_label, count(*)::BIGINT AS votes
      FROM r JOIN kk ON r.rank <= kk.k GROUP BY ALL),
c AS (SELECT metric, query_id, dataset, label, k,
             arg_min(neighbor_label, (-votes, neighbor_label)) AS prediction,
             CASE WHEN coalesce(sum(votes) FILTER (WHERE neighbor_label = label), 0) >= max(votes)
                  THEN 1 ELSE 0 END AS hit
      FROM v GROUP BY ALL),
s AS (SELECT dataset, metric, k, avg(hit) AS score, avg((prediction = label)::INT::DOUBLE) AS accuracy
      FROM c GROUP BY ALL),
grid AS (SELECT DISTINCT dataset, unnest(['manhattan', 'euclidean', 'chebyshev', 'cosine']) AS metric FROM split),
gk AS (SELECT dataset, metric, k FROM grid, kk)
SELECT gk.dataset, gk.metric, gk.k::INT AS k, score, accuracy FROM gk LEFT JOIN s USING (dataset, metric, k)"""


def _distances(q: str, t: str) -> str:
    """Pair table of query rows ``q`` and training rows ``t`` (``a``/``b`` features)."""
    return f"""SELECT query_id, neighbor_id, dataset, label, neighbor_label,
             list_sum(list_transform(generate_series(1, len(a)), lambda i: abs(a[i] - b[i]))) AS manhattan,
             sqrt(list_sum(list_transform(generate_series(1, len(a)), lambda i: (a[i] - b[i]) * (a[i] - b[i])))) AS euclidean,
             list_max(list_transform(generate_series(1, len(a)), lambda i: abs(a[i] - b[i]))) AS chebyshev,
             CASE WHEN list_sum(list_transform(a, lambda x: x * x)) > 0
                   AND list_sum(list_transform(b, lambda x: x * x)) > 0
                  THEN 1 - list_sum(list_transform(generate_series(1, len(a)), lambda i: a[i] * b[i]))
                       / (sqrt(list_sum(list_transform(a, lambda x: x * x)))
                          * sqrt(list_sum(list_transform(b, lambda x: x * x)))) END AS cosine
      FROM {q} JOIN {t} USING (dataset)"""


def _text_sql() -> str:
    from sparkloom.plans.samples import PARSE_LABELED_TEXT_SQL

    return f"""WITH acc AS ({PARSE_LABELED_TEXT_SQL}),
w AS (SELECT arg_max(n, (c, n)) AS width FROM (SELECT len(features) AS n, count(*) AS c FROM acc GROUP BY ALL)),
split AS (SELECT line_id AS sample_id, 'text' AS dataset, features, label,
                 (('0x' || substr(md5('10:' || line_id), 1, 8))::UBIGINT % 100) < 30 AS is_test
          FROM acc, w WHERE len(features) = w.width),
q AS (SELECT sample_id AS query_id, dataset, features AS a, label FROM split WHERE is_test),
t AS (SELECT sample_id AS neighbor_id, dataset, features AS b, label AS neighbor_label FROM split WHERE NOT is_test),
p AS ({_distances('q', 't')}),
l AS (SELECT query_id, label, neighbor_id, neighbor_label, m.metric, m.distance
      FROM (SELECT *, unnest([{{'metric': 'manhattan', 'distance': manhattan}},
                              {{'metric': 'euclidean', 'distance': euclidean}},
                              {{'metric': 'chebyshev', 'distance': chebyshev}},
                              {{'metric': 'cosine', 'distance': cosine}}]) AS m FROM p)
      WHERE m.distance IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY metric, query_id
                                   ORDER BY distance, neighbor_label COLLATE "binary", neighbor_id) AS rank FROM l),
v AS (SELECT metric, query_id, label, neighbor_label, count(*)::BIGINT AS votes FROM r WHERE rank <= 5 GROUP BY ALL),
c AS (SELECT metric, query_id, label,
             arg_max(neighbor_label, (votes, -rank_of)) AS prediction,
             CASE WHEN coalesce(sum(votes) FILTER (WHERE neighbor_label = label), 0) >= max(votes)
                  THEN 1 ELSE 0 END AS hit
      FROM (SELECT *, dense_rank() OVER (PARTITION BY metric, query_id ORDER BY neighbor_label COLLATE "binary")
                       AS rank_of FROM v) GROUP BY ALL),
s AS (SELECT metric, avg(hit) AS score, avg((prediction = label)::INT::DOUBLE) AS accuracy FROM c GROUP BY metric),
sizes AS (SELECT count(*) FILTER (WHERE is_test)::BIGINT AS test_rows,
                 count(*) FILTER (WHERE NOT is_test)::BIGINT AS train_rows FROM split),
grid AS (SELECT unnest(['manhattan', 'euclidean', 'chebyshev', 'cosine']) AS metric)
SELECT grid.metric, 5 AS k, (w.width + 1)::INT AS num_fields, test_rows, train_rows, score, accuracy
FROM grid CROSS JOIN sizes CROSS JOIN w LEFT JOIN s USING (metric)"""


KNN_EVALUATE_TEXT_SQL = _text_sql()


def _unlabelled_sql() -> str:
    return f"""WITH {CLEAN_LABELLED_CTE},
q AS (SELECT g.sample_id AS query_id, g.dataset, g.features AS a, NULL::INT AS label FROM good g
      WHERE g.sample_id NOT IN (SELECT sample_id FROM target_rows)),
t AS (SELECT sample_id AS neighbor_id, dataset, features AS b, label AS neighbor_label FROM labelled),
p AS ({_distances('q', 't')}),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY manhattan, neighbor_label, neighbor_id) AS rank
      FROM p),
v AS (SELECT query_id, dataset, neighbor_label, count(*)::BIGINT AS votes FROM r WHERE rank <= 5 GROUP BY ALL)
SELECT query_id AS sample_id, dataset, arg_min(neighbor_label, (-votes, neighbor_label)) AS prediction,
       max(votes) AS votes
FROM v GROUP BY query_id, dataset"""


KNN_PREDICT_UNLABELED_SQL = _unlabelled_sql()

APPROX_NEAREST_NEIGHBORS_SQL = f"""{_NEAREST}
SELECT query_id, rank::INT AS rank, neighbor_id, distance FROM nn WHERE metric = 'euclidean'"""

SUSPECT_LABELS_SQL = f"""WITH {CLEAN_LABELLED_CTE},
p AS (SELECT q.sample_id, q.dataset, q.label, t.sample_id AS neighbor_id, t.label AS neighbor_label,
             round(list_sum(list_transform(generate_series(1, len(q.features)), lambda i: abs(q.features[i] - t.features[i]))), 9) AS distance
      FROM labelled q JOIN labelled t ON q.dataset = t.dataset AND q.sample_id <> t.sample_id),
nn AS (SELECT * FROM p WHERE isfinite(distance)
       QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY distance, neighbor_label, neighbor_id) <= 5),
v AS (SELECT sample_id, dataset, label, neighbor_label, count(*)::BIGINT AS votes FROM nn GROUP BY ALL)
SELECT sample_id, dataset, label, arg_min(neighbor_label, (-votes, neighbor_label)) AS suggestion, max(votes) AS votes,
       coalesce(sum(votes) FILTER (WHERE neighbor_label = label), 0)::BIGINT AS own_votes
FROM v GROUP BY ALL HAVING max(votes) > coalesce(sum(votes) FILTER (WHERE neighbor_label = label), 0)"""

KNN_OWN_DISTANCE_SQL = """
WITH s AS (SELECT *, (('0x' || substr(md5('10:' || tree_id), 1, 8))::UBIGINT % 100) < 30 AS is_test FROM orchard_trees
           WHERE isfinite(height) AND isfinite(moisture)),
p AS (SELECT q.tree_id, q.healthy, t.healthy AS vote,
             round(abs(q.height - t.height) / 10 + abs(q.moisture - t.moisture) / 100
                   + (q.rootstock IS DISTINCT FROM t.rootstock)::INT + (q.grower IS DISTINCT FROM t.grower)::INT, 9) AS distance,
             t.tree_id AS other
      FROM s q JOIN s t ON q.is_test AND NOT t.is_test),
nn AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY tree_id ORDER BY distance, vote, other) <= 5),
v AS (SELECT tree_id, healthy, vote, count(*)::BIGINT AS votes FROM nn GROUP BY ALL)
SELECT tree_id, healthy, arg_min(vote, (-votes, vote)) AS prediction, max(votes) AS votes FROM v GROUP BY ALL"""
