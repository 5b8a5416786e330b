SELECT * FROM colour_measures
