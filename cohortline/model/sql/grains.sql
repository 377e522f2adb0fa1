-- The four reporting grains, with their calendar units.
SELECT *
FROM (VALUES ('daily', 'day'), ('weekly', 'week'), ('monthly', 'month'), ('yearly', 'year'))
    AS named(grain, unit)
