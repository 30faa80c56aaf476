-- uses: detections
WITH ranking AS (
    SELECT arrival_day,
           row_number() OVER (PARTITION BY arrival_day ORDER BY count(*) DESC, device_id)::INTEGER
               AS place,
           device_id, count(*) AS attacks,
           count(*) / sum(count(*)) OVER (PARTITION BY arrival_day) AS day_share
    FROM (SELECT *, arrived_at::DATE AS arrival_day FROM device_detections WHERE status = 'ATTACK')
    GROUP BY arrival_day, device_id
)
SELECT today.*, yesterday.place AS previous_place
FROM ranking today LEFT JOIN ranking yesterday
    ON yesterday.device_id = today.device_id AND yesterday.arrival_day = today.arrival_day - 1
WHERE today.place <= 10
