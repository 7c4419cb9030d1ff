"""Reference SQL (DuckDB dialect) for the trip study jobs, over views named after the input
tables. Each constant states, in plain SQL, what the job of the same name returns; the tests
run it next to the Spark job and compare the rows.

DuckDB numbers weekdays from 0 (Sunday), one lower than Spark.
"""

from foldwise.functions.zones import AIRPORT_ZONE_IDS, MANHATTAN_ZONE_IDS

_AIRPORT = ", ".join(str(i) for i in AIRPORT_ZONE_IDS)
_MANHATTAN = ", ".join(str(i) for i in MANHATTAN_ZONE_IDS)

CONFORMED_TRIPS_CTE = """
conformed AS (
  SELECT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
         CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
         payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, airport_fee, 'trip_records' AS source_table
  FROM trip_records
  UNION ALL
  SELECT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE),
         store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
         tip_amount, tolls_amount, CAST(NULL AS DOUBLE), total_amount, congestion_surcharge,
         Airport_fee, 'trip_records_v1'
  FROM trip_records_v1
)"""

CLEAN_TRIPS_CTE = CONFORMED_TRIPS_CTE + f""",
passing AS (
  SELECT * FROM conformed
  WHERE fare_amount > 0 AND trip_distance > 0 AND trip_distance < 200
    AND tpep_pickup_datetime < tpep_dropoff_datetime
    AND (RatecodeID IS NULL OR RatecodeID <> 99)
    AND PULocationID IS NOT NULL AND payment_type IS NOT NULL
    AND year(tpep_pickup_datetime) = 2024
),
labelled AS (
  SELECT *,
    CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
    CASE WHEN PULocationID IN ({_AIRPORT}) THEN 'airport'
         WHEN PULocationID IN ({_MANHATTAN}) THEN 'manhattan' ELSE 'other' END AS origin_zone,
    CASE WHEN payment_type = 1 THEN 'card' ELSE 'noncard' END AS pay_class
  FROM passing
),
clean AS (
  SELECT * EXCLUDE (source_table), day_type || '|' || origin_zone || '|' || pay_class AS stratum
  FROM labelled
)"""

SAMPLE_CTE = CLEAN_TRIPS_CTE + """,
sizes AS (SELECT stratum, CAST(count(*) AS BIGINT) AS n_pop FROM clean GROUP BY stratum),
total AS (SELECT CAST(sum(n_pop) AS BIGINT) AS n_all FROM sizes),
plan AS (
  SELECT stratum, n_pop,
         LEAST(n_pop, GREATEST(200, (80000 * n_pop + n_all - 1) // n_all)) AS quota
  FROM sizes, total
),
plan_step AS (SELECT *, GREATEST(1, n_pop // quota) AS step FROM plan),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY stratum ORDER BY tpep_pickup_datetime, trip_id) AS r
  FROM clean c
),
sample AS (
  SELECT ranked.* EXCLUDE (r) FROM ranked JOIN plan_step USING (stratum)
  WHERE (r - 1) % step = 0 AND r <= 1 + step * (quota - 1)
)"""

SUPERVISED_CTE = SAMPLE_CTE + """,
featured AS (
  SELECT * REPLACE (
           CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 1.0 ELSE passenger_count END AS passenger_count,
           CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0.0 ELSE congestion_surcharge END AS congestion_surcharge,
           CASE WHEN airport_fee IS NULL OR isnan(airport_fee) THEN 0.0 ELSE airport_fee END AS airport_fee),
         (epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000) / 60.0 AS trip_duration_min,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dow,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
  FROM sample
),
kept AS (SELECT * FROM featured WHERE trip_duration_min > 0 AND trip_duration_min < 180),
cap AS (SELECT quantile_cont(tip_amount, 0.99) AS cap FROM kept),
capped AS (
  SELECT kept.* REPLACE (CASE WHEN tip_amount > cap THEN cap ELSE tip_amount END AS tip_amount)
  FROM kept, cap
),
supervised AS (
  SELECT * EXCLUDE (pickup_hour, pickup_dow, pickup_month, trip_duration_min),
         trip_duration_min, pickup_hour, pickup_dow, pickup_month,
         CASE WHEN CAST(tip_amount AS DOUBLE) / fare_amount > 0.2 THEN 1 ELSE 0 END AS label
  FROM capped WHERE pay_class = 'card'
)"""

RETENTION_REPORT_SQL = "WITH " + CLEAN_TRIPS_CTE + """
SELECT (SELECT count(*) FROM conformed) AS raw_rows, (SELECT count(*) FROM clean) AS clean_rows,
       100.0 * ((SELECT count(*) FROM conformed) - (SELECT count(*) FROM clean)) / (SELECT count(*) FROM conformed) AS discarded_pct
"""

STRATUM_PROFILE_SQL = "WITH " + CLEAN_TRIPS_CTE + """
SELECT stratum, count(*) AS n_pop, count(*) / sum(count(*)) OVER () AS share
FROM clean GROUP BY stratum
"""

SMALLEST_STRATUM_SQL = "WITH " + CLEAN_TRIPS_CTE + """
SELECT stratum, count(*) AS n FROM clean GROUP BY stratum ORDER BY n, stratum LIMIT 1
"""

STRATUM_MONTH_PROFILE_SQL = "WITH " + CLEAN_TRIPS_CTE + """
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, stratum, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(month(tpep_pickup_datetime) AS INTEGER)) AS share
FROM clean GROUP BY 1, 2
"""

TRIP_AMOUNT_QUANTILES_SQL = "WITH " + CLEAN_TRIPS_CTE + """,
long AS (
  SELECT 'fare_amount' AS column_name, fare_amount AS v FROM clean
  UNION ALL SELECT 'trip_distance', trip_distance FROM clean
  UNION ALL SELECT 'tip_amount', tip_amount FROM clean
),
qv AS (
  SELECT column_name, quantile_cont(v, [0.01, 0.25, 0.5, 0.75, 0.99]) AS vals
  FROM long GROUP BY column_name
)
SELECT column_name, CAST([0.01, 0.25, 0.5, 0.75, 0.99][i] AS DOUBLE) AS q, vals[i] AS value
FROM qv, range(1, 6) t(i)
"""

PICKUP_RANK_IN_STRATUM_SQL = "WITH " + CLEAN_TRIPS_CTE + """
SELECT stratum, row_number() OVER (PARTITION BY stratum ORDER BY tpep_pickup_datetime, trip_id) AS rank, trip_id
FROM clean
"""

TRIP_TIME_FEATURES_SQL = "WITH " + CLEAN_TRIPS_CTE + """
SELECT trip_id,
       (epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000) / 60.0 AS trip_duration_min,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dow,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 1.0 ELSE passenger_count END AS passenger_count,
       CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0.0 ELSE congestion_surcharge END AS congestion_surcharge,
       CASE WHEN airport_fee IS NULL OR isnan(airport_fee) THEN 0.0 ELSE airport_fee END AS airport_fee
FROM clean
"""

COCHRAN_SAMPLE_SIZE_SQL = "WITH " + CLEAN_TRIPS_CTE + """,
sizes AS (SELECT stratum, count(*) AS n FROM clean GROUP BY stratum
          UNION ALL SELECT 'all', count(*) FROM clean)
SELECT stratum, CAST(n AS BIGINT) AS n_pop,
       CAST(CASE WHEN n = 0 THEN 0 ELSE (9604 * n + (n + 9603) - 1) // (n + 9603) END AS BIGINT) AS n_min
FROM sizes
"""

ALLOCATE_QUOTAS_SQL = "WITH " + SAMPLE_CTE + """
SELECT stratum, n_pop, CAST(quota AS BIGINT) AS quota, CAST(step AS BIGINT) AS step FROM plan_step
"""

DRAW_STRATIFIED_SAMPLE_SQL = "WITH " + SAMPLE_CTE + """
SELECT * FROM sample
"""

SAMPLE_REPRESENTATIVENESS_SQL = "WITH " + SAMPLE_CTE + """,
s AS (SELECT stratum, count(*) AS n_sample FROM sample GROUP BY stratum),
j AS (
  SELECT sizes.stratum, sizes.n_pop, CAST(coalesce(s.n_sample, 0) AS BIGINT) AS n_sample
  FROM sizes LEFT JOIN s USING (stratum)
),
shares AS (
  SELECT *, n_pop / sum(n_pop) OVER () AS share_pop, n_sample / sum(n_sample) OVER () AS share_sample FROM j
)
SELECT *, abs(share_pop - share_sample) AS abs_err, max(abs(share_pop - share_sample)) OVER () AS max_abs_err
FROM shares
"""

SAMPLE_MIRRORS_POPULATION_SQL = SAMPLE_REPRESENTATIVENESS_SQL

REPRESENTATIVENESS_LONG_SQL = "WITH " + SAMPLE_CTE + """,
s AS (SELECT stratum, count(*) AS n_sample FROM sample GROUP BY stratum),
j AS (SELECT sizes.stratum, sizes.n_pop, coalesce(s.n_sample, 0) AS n_sample FROM sizes LEFT JOIN s USING (stratum)),
shares AS (SELECT stratum, n_pop / sum(n_pop) OVER () AS p, n_sample / sum(n_sample) OVER () AS q FROM j)
SELECT stratum, 'population' AS source, p AS share FROM shares
UNION ALL SELECT stratum, 'sample', q FROM shares
"""

BUILD_CLEAN_TRIPS_SQL = "WITH " + CLEAN_TRIPS_CTE + """
SELECT * FROM clean
"""

INGEST_TRIP_MONTHS_SQL = "WITH " + CONFORMED_TRIPS_CTE + """
SELECT * EXCLUDE (source_table) FROM conformed
"""

TRIP_PREVIEW_SQL = "WITH " + CONFORMED_TRIPS_CTE + """
SELECT tpep_pickup_datetime, trip_distance, PULocationID, payment_type, fare_amount, tip_amount, total_amount
FROM conformed ORDER BY tpep_pickup_datetime, trip_id LIMIT 5
"""

RULE_FAILURE_COUNTS_SQL = "WITH " + CONFORMED_TRIPS_CTE + """,
flags AS (
  SELECT source_table,
    NOT coalesce(fare_amount > 0, false) AS fare_positive,
    NOT coalesce(trip_distance > 0, false) AS distance_positive,
    NOT coalesce(trip_distance < 200, false) AS distance_below_200,
    NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false) AS pickup_before_dropoff,
    NOT coalesce(RatecodeID IS NULL OR RatecodeID <> 99, false) AS ratecode_not_99,
    PULocationID IS NULL AS pickup_zone_present,
    payment_type IS NULL AS payment_type_present,
    NOT coalesce(year(tpep_pickup_datetime) = 2024, false) AS pickup_year_2024
  FROM conformed
),
agg AS (
  SELECT source_table, count(*) AS rows,
    count_if(fare_positive) AS fare_positive, count_if(distance_positive) AS distance_positive,
    count_if(distance_below_200) AS distance_below_200, count_if(pickup_before_dropoff) AS pickup_before_dropoff,
    count_if(ratecode_not_99) AS ratecode_not_99, count_if(pickup_zone_present) AS pickup_zone_present,
    count_if(payment_type_present) AS payment_type_present, count_if(pickup_year_2024) AS pickup_year_2024
  FROM flags GROUP BY source_table
)
SELECT source_table, rule, CAST(failed AS BIGINT) AS failed, CAST(rows AS BIGINT) AS rows
FROM agg UNPIVOT (failed FOR rule IN (fare_positive, distance_positive, distance_below_200,
  pickup_before_dropoff, ratecode_not_99, pickup_zone_present, payment_type_present, pickup_year_2024))
"""

REPEATED_TRIP_REPORT_SQL = """
WITH ids AS (
  SELECT 'trip_records' AS source_table, trip_id FROM trip_records
  UNION ALL SELECT 'trip_records_v1', trip_id FROM trip_records_v1
),
per AS (SELECT source_table, trip_id, count(*) AS c FROM ids GROUP BY 1, 2)
SELECT source_table, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_trips,
       count_if(c > 1) AS repeated_trips, CAST(sum(c) - count(*) AS BIGINT) AS surplus_rows
FROM per GROUP BY source_table
"""

BUILD_SUPERVISED_SET_SQL = "WITH " + SUPERVISED_CTE + """
SELECT * FROM supervised
"""

CLASS_BALANCE_SQL = "WITH " + SUPERVISED_CTE + """
SELECT label, count(*) AS n, (SELECT avg(label) FROM supervised) AS prevalence
FROM supervised GROUP BY label
"""

K_TRADEOFF_SQL = "WITH " + SUPERVISED_CTE + """,
smallest AS (SELECT min(c) AS m FROM (SELECT count(*) AS c FROM supervised GROUP BY stratum)),
ks AS (SELECT unnest([3, 5, 10]) AS k)
SELECT CAST(k AS INTEGER) AS k, CAST(k AS INTEGER) AS n_fits, round(100.0 * (k - 1) / k, 1) AS train_pct,
       CAST(m // k AS BIGINT) AS min_stratum_per_fold
FROM ks, smallest
"""

LABEL_RATE_BY_STRATUM_SQL = "WITH " + CLEAN_TRIPS_CTE + """,
featured AS (
  SELECT *, (epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000) / 60.0 AS trip_duration_min
  FROM clean
),
kept AS (SELECT * FROM featured WHERE trip_duration_min > 0 AND trip_duration_min < 180),
cap AS (SELECT quantile_cont(tip_amount, 0.99) AS cap FROM kept),
labelled_rows AS (
  SELECT stratum, pay_class,
         CASE WHEN CAST(CASE WHEN tip_amount > cap THEN cap ELSE tip_amount END AS DOUBLE) / fare_amount > 0.2 THEN 1 ELSE 0 END AS label
  FROM kept, cap
)
SELECT stratum, count(*) AS n, count_if(label = 1) AS positives, count_if(label = 1) / count(*) AS prevalence
FROM labelled_rows WHERE pay_class = 'card' GROUP BY stratum
"""

# Fold counts follow from stratum x label cell sizes alone: with rank from 1 and fold = rank
# mod k, a cell of n rows puts floor(n / k) rows in fold 0 and floor((n - f) / k) + 1 rows in
# fold f >= 1 when f <= n.
FOLD_CELLS_CTE = SUPERVISED_CTE + """,
cells AS (SELECT stratum, day_type, origin_zone, label, count(*) AS n FROM supervised GROUP BY ALL),
cell_folds AS (
  SELECT stratum, day_type, origin_zone, label, f AS fold,
         CASE WHEN f = 0 THEN n // 5 WHEN f <= n THEN (n - f) // 5 + 1 ELSE 0 END AS cnt
  FROM cells, range(0, 5) t(f)
)"""

FOLD_SIZES_SQL = "WITH " + FOLD_CELLS_CTE + """
SELECT CAST(fold AS INTEGER) AS fold, CAST(sum(cnt) AS BIGINT) AS n FROM cell_folds GROUP BY fold HAVING sum(cnt) > 0
"""

FOLD_CLASS_COUNTS_SQL = "WITH " + FOLD_CELLS_CTE + """
SELECT CAST(fold AS INTEGER) AS fold, label, CAST(sum(cnt) AS BIGINT) AS n FROM cell_folds
GROUP BY fold, label HAVING sum(cnt) > 0
"""

FOLD_CLASS_BALANCE_SQL = "WITH " + FOLD_CELLS_CTE + """
SELECT CAST(fold AS INTEGER) AS fold, round(sum(cnt * label) / sum(cnt), 4) AS positive_rate, CAST(sum(cnt) AS BIGINT) AS n
FROM cell_folds GROUP BY fold HAVING sum(cnt) > 0
"""

FOLD_COMPOSITION_SQL = "WITH " + FOLD_CELLS_CTE + """,
sf AS (SELECT stratum, fold, sum(cnt) AS c FROM cell_folds GROUP BY stratum, fold),
ft AS (SELECT fold, sum(c) AS t FROM sf GROUP BY fold),
pct AS (SELECT sf.stratum, sf.fold, CASE WHEN t = 0 THEN 0.0 ELSE round(100.0 * c / t, 2) END AS p FROM sf JOIN ft USING (fold))
SELECT stratum,
""" + ",\n".join(f"  coalesce(max(p) FILTER (WHERE fold = {i}), 0.0) AS fold_{i}" for i in range(5)) + """
FROM pct GROUP BY stratum
"""

AUDIT_FOLDS_SQL = "WITH " + FOLD_CELLS_CTE + """,
per AS (SELECT fold, sum(cnt) AS c FROM cell_folds GROUP BY fold HAVING sum(cnt) > 0)
SELECT (SELECT count(*) FROM supervised) AS n_source, CAST(sum(c) AS BIGINT) AS n_folded,
       (SELECT count(*) FROM supervised) = sum(c) AS sums_match, count(*) AS n_fold_ids,
       CAST(min(fold) AS INTEGER) AS min_fold, CAST(max(fold) AS INTEGER) AS max_fold,
       count(*) = 5 AS ids_complete, CAST(5 - count(*) AS INTEGER) AS empty_folds
FROM per
"""

INDEX_ZONE_CATEGORIES_SQL = "WITH " + FOLD_CELLS_CTE + """,
train AS (
  SELECT 'origin_zone' AS column_name, origin_zone AS value, sum(cnt) AS n FROM cell_folds WHERE fold <> 0 GROUP BY origin_zone
  UNION ALL
  SELECT 'day_type', day_type, sum(cnt) FROM cell_folds WHERE fold <> 0 GROUP BY day_type
)
SELECT column_name, value, CAST(n AS BIGINT) AS n_train,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS idx
FROM train WHERE n > 0
"""

SAMPLE_FEATURE_BALANCE_SQL = "WITH " + SAMPLE_CTE + """,
pop AS (
  UNPIVOT (SELECT stratum, fare_amount, trip_distance, tip_amount, tolls_amount, passenger_count FROM clean)
  ON fare_amount, trip_distance, tip_amount, tolls_amount, passenger_count INTO NAME feature VALUE v
),
smp AS (
  UNPIVOT (SELECT stratum, fare_amount, trip_distance, tip_amount, tolls_amount, passenger_count FROM sample)
  ON fare_amount, trip_distance, tip_amount, tolls_amount, passenger_count INTO NAME feature VALUE v
),
pm AS (SELECT stratum, feature, avg(v) AS pop_mean FROM pop GROUP BY ALL),
sm AS (SELECT stratum, feature, avg(v) AS sample_mean FROM smp GROUP BY ALL)
SELECT pm.stratum, pm.feature, pop_mean, sample_mean, sample_mean - pop_mean AS diff,
       CASE WHEN pop_mean <> 0 THEN (sample_mean - pop_mean) / abs(pop_mean) END AS rel_diff
FROM pm LEFT JOIN sm USING (stratum, feature)
"""
