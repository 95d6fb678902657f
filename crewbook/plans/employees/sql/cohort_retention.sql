SELECT year(joined_on)::INTEGER AS year_joined, after_days, count(*) AS observed_count,
    count(*) FILTER (left_on IS NULL OR left_on >= joined_on + after_days) AS retained_count,
    retained_count / observed_count AS retention
FROM spans, (VALUES (30), (90), (365), (730)) milestones(after_days)
WHERE joined_on + after_days <= (SELECT max(greatest(joined_on, left_on)) FROM spans)
GROUP BY 1, 2
