-- Exports of the years before 2021 lack two columns, and CSV does not tell the empty text from null.
SELECT * REPLACE (
    if(crime_year < 2021, NULL, ward) AS ward, if(crime_year < 2021, NULL, community_area) AS community_area,
    nullif(case_number, '') AS case_number, nullif(date_text, '') AS date_text, nullif(block, '') AS block,
    nullif(iucr, '') AS iucr, nullif(primary_type, '') AS primary_type, nullif(description, '') AS description,
    nullif(location_description, '') AS location_description, nullif(fbi_code, '') AS fbi_code,
    nullif(updated_on, '') AS updated_on, nullif(location_text, '') AS location_text
)
FROM chicago_crimes
