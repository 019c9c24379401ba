-- The facts that name a location.
SELECT * FROM wide_facts WHERE to_intersection_name IS NOT NULL AND direction IS NOT NULL
