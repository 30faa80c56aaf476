-- uses: archived_records
WITH scaled AS (
    SELECT arrival_day, feature,
           CASE WHEN isfinite(value) THEN (value - mean) / if(std = 0, 1, std) END AS number
    FROM (
        SELECT arrived_at::DATE AS arrival_day, $each_numeric FROM records
        UNION ALL
        SELECT NULL, $each_numeric FROM connections
    ) JOIN scaler_params USING (feature)
),
histograms AS (
    SELECT arrival_day, feature, count(*) AS logs, avg(number) AS mean,
           histogram(CASE WHEN number IS NULL THEN 8
                          ELSE len([cut FOR cut IN [-2, -1, -0.5, 0, 0.5, 1, 2] IF cut <= number])
                     END) AS bins
    FROM scaled
    GROUP BY arrival_day, feature
),
shares AS (
    SELECT *, (coalesce(bins[bin], 0) + 0.5) / (logs + 4.5) AS share
    FROM (SELECT *, unnest(range(9)) AS bin FROM histograms)
)
SELECT q.arrival_day, feature, q.logs,
       sum((q.share - p.share) * ln(q.share / p.share)) AS stability_index,
       q.mean - p.mean AS mean_shift
FROM shares q JOIN shares p USING (feature, bin)
WHERE q.arrival_day IS NOT NULL AND p.arrival_day IS NULL
GROUP BY ALL
