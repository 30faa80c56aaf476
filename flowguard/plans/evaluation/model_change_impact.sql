-- uses: detections, archived_records, margins
WITH published AS (
    SELECT device_id, timestamp, arg_max(status, status_offset) = 'ATTACK' AS was_flagged
    FROM detections
    GROUP BY device_id, timestamp
),
rescored AS (
    SELECT device_id, timestamp, label, status = 'ATTACK' AS is_flagged
    FROM (SELECT DISTINCT device_id, timestamp, $fields, status FROM scored)
    QUALIFY count(*) OVER (PARTITION BY device_id, timestamp) = 1
)
SELECT label, count(*) AS verdicts, count(*) FILTER (was_flagged) AS flagged_before,
       count(*) FILTER (is_flagged AND NOT was_flagged) AS newly_flagged,
       count(*) FILTER (was_flagged AND NOT is_flagged) AS no_longer_flagged,
       (newly_flagged + no_longer_flagged) / count(*) AS changed_share
FROM rescored JOIN published USING (device_id, timestamp)
GROUP BY label
