WITH classed AS (
    SELECT *, CASE
        WHEN ofns_desc IN ('ASSAULT 3 & RELATED OFFENSES', 'FELONY ASSAULT', 'ROBBERY', 'SEX CRIMES',
                           'MURDER & NON-NEGL. MANSLAUGHTER', 'RAPE', 'OFFENSES AGAINST THE PERSON',
                           'KIDNAPPING & RELATED OFFENSES') THEN 'violent'
        WHEN ofns_desc IN ('PETIT LARCENY', 'GRAND LARCENY', 'BURGLARY', 'GRAND LARCENY OF MOTOR VEHICLE',
                           'CRIMINAL MISCHIEF & RELATED OF', 'POSSESSION OF STOLEN PROPERTY',
                           'PETIT LARCENY OF MOTOR VEHICLE', 'ARSON', 'BURGLAR''S TOOLS',
                           'UNAUTHORIZED USE OF A VEHICLE') THEN 'property'
        WHEN ofns_desc IS NOT NULL THEN 'other' END AS class
    FROM placed_complaints
    WHERE crime_year IS NOT NULL
)
SELECT district, crime_year, crime_month,
       avg(if(class = 'violent', 1, 0)) AS pct_violent_crimes,
       avg(if(class = 'property', 1, 0)) AS pct_property_crimes,
       avg(if(class = 'other', 1, 0)) AS pct_other_offenses
FROM classed
GROUP BY ALL
