SELECT cmplnt_num, district, cmplnt_fr_dt, ofns_desc, latitude, longitude FROM placed_complaints
