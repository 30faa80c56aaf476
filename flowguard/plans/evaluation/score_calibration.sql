-- uses: archived_records, margins
SELECT model, least(floor(10 * probability), 9)::INTEGER AS bin_no, count(*) AS logs,
       count(*) FILTER (is_attack) AS attacks, attacks / logs AS attack_share,
       avg(probability) AS mean_probability,
       avg((probability - is_attack::INTEGER) ** 2) AS squared_error
FROM (SELECT *, 1 / (1 + exp(least(-margin, 700))) AS probability FROM labelled_margins)
GROUP BY model, bin_no
