-- Each category with the PM2.5 level from which, and below which, it applies.
SELECT * FROM (VALUES
    ('Good', 0, 30), ('Satisfactory', 30, 60), ('Moderate', 60, 90), ('Poor', 90, 120),
    ('Very Poor', 120, 250), ('Severe', 250, 'inf'::DOUBLE), ('Severe', '-inf'::DOUBLE, 0)
) AS bands(category, low, high)
