-- uses: archived_records, margins
WITH ranked AS (
    SELECT model, is_attack,
           (rank() OVER ascending + count(*) OVER ascending) / 2 AS middle_rank,
           avg(is_attack::INTEGER) OVER (PARTITION BY model ORDER BY round(margin, 6) DESC)
               AS attack_share
    FROM labelled_margins
    WINDOW ascending AS (PARTITION BY model ORDER BY round(margin, 6))
)
SELECT model, count(*) FILTER (is_attack) AS attacks, count(*) FILTER (NOT is_attack) AS normals,
       (avg(middle_rank) FILTER (is_attack) - (attacks + 1) / 2) / nullif(normals, 0) AS roc_auc,
       CASE WHEN normals > 0 THEN avg(attack_share) FILTER (is_attack) END AS average_precision
FROM (VALUES ('linear'), ('network')) models(model) LEFT JOIN ranked USING (model)
GROUP BY model
