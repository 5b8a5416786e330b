SELECT c.*, d.dist_num, d.dist_label
FROM chicago_crimes c
JOIN covering p ON p.layer = 'chicago' AND p.x = c.longitude AND p.y = c.latitude
JOIN chicago_districts d ON md5(d.the_geom) = p.id
