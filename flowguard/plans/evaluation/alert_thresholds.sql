-- uses: archived_records, margins
WITH scores AS (
    SELECT protocol_type, is_attack, round(margin, 6) AS score
    FROM labelled_margins
    WHERE model = 'network'
),
thresholds AS (
    SELECT protocol_type AS protocol, score AS threshold
    FROM scores
    WHERE NOT is_attack
    QUALIFY row_number() OVER (PARTITION BY protocol_type ORDER BY score DESC)
            = count(*) OVER (PARTITION BY protocol_type) // 100 + 1
)
SELECT protocol_type, count(*) FILTER (NOT is_attack) AS normals,
       count(*) FILTER (is_attack) AS attacks, threshold,
       count(*) FILTER (NOT is_attack AND score > threshold) AS false_alarms,
       count(*) FILTER (is_attack AND score > threshold) AS caught,
       caught / nullif(attacks, 0) AS attack_recall
FROM scores JOIN thresholds ON protocol_type IS NOT DISTINCT FROM protocol
GROUP BY protocol_type, threshold
