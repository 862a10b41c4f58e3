-- The attention scale.
SELECT * FROM (VALUES (0, 'NoAction'), (1, 'Cold'), (2, 'Require Follow Up'), (3, 'Urgent'))
  AS scale(target, category)
