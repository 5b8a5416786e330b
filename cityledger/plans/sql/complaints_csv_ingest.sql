SELECT cmplnt_num, nullif(cmplnt_fr_dt, '') AS cmplnt_fr_dt, day AS began_on, ky_cd, nullif(ofns_desc, '') AS ofns_desc,
       nullif(prem_typ_desc, '') AS prem_typ_desc, latitude, longitude,
       CASE WHEN NOT coalesce(isfinite(latitude) AND isfinite(longitude), false) THEN 'no_location'
            WHEN day IS NULL THEN 'bad_date'
            WHEN year(day) = 1025 THEN 'mistyped_year'
            ELSE 'ok' END AS status
FROM complaints LEFT JOIN times ON text = cmplnt_fr_dt
