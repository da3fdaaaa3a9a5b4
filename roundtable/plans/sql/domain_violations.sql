-- Rounds whose phase or round type lies outside the allowed values.
SELECT id AS round_id, 'phase' AS column_name, phase AS value
FROM rounds WHERE phase IS NOT NULL AND phase NOT IN ('submitting', 'voting', 'results')
UNION ALL
SELECT id, 'round_type', round_type
FROM rounds WHERE round_type IS NOT NULL AND round_type NOT IN ('word', 'review')
