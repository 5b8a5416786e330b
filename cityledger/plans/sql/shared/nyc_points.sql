SELECT x AS longitude, y AS latitude, id::BIGINT AS district FROM covering WHERE layer = 'nyc'
