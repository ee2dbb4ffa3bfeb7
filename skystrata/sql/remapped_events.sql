-- Every delivery under the fixed mapping: the delay may have its new name, and CANCELLED may be a boolean.
SELECT * REPLACE (
    coalesce(dep_delay_new, document ->> 'DEP_DELAY_MINUTES') AS dep_delay_new,
    CASE cancelled WHEN 'true' THEN '1' WHEN 'false' THEN '0' ELSE cancelled END AS cancelled
)
FROM hub_events
