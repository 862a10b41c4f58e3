SELECT * EXCLUDE (viewpoint) FROM labels_by_viewpoint WHERE viewpoint = 'current'
