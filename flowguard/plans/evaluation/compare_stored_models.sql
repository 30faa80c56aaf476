-- uses: archived_records, margins
SELECT label, count(*) AS logs, count(*) FILTER (linear_margin IS NULL) AS unscored,
       count(*) FILTER (linear_margin > 0 AND network_margin > 0) AS flagged_by_both,
       count(*) FILTER (linear_margin > 0 AND network_margin <= 0) AS linear_only,
       count(*) FILTER (linear_margin <= 0 AND network_margin > 0) AS network_only,
       count(*) FILTER (linear_margin <= 0 AND network_margin <= 0) AS flagged_by_neither,
       (flagged_by_both + flagged_by_neither) / nullif(logs - unscored, 0) AS agreement
FROM scored
GROUP BY label
