-- The cleaned policies and all their usable changes.
SELECT *, false AS cancelled FROM stage_policies
UNION ALL BY NAME
SELECT * FROM usable_changes
