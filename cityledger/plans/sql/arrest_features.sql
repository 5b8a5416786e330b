SELECT * FROM arrest_feature_rows
