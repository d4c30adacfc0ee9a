SELECT level, stage, grouping(level) = 1 AS level_all, grouping(stage) = 1 AS stage_all, count(*) AS n
FROM log_lines GROUP BY CUBE (level, stage)
