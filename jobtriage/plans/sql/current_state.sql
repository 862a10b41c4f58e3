-- Every current job with a summary of its current children.
SELECT * FROM state_by_viewpoint WHERE viewpoint = 'current'
