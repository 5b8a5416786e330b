SELECT (SELECT count(*) FROM (SELECT DISTINCT district FROM placed_arrests)) AS districts,
       (SELECT count(*) FROM (SELECT DISTINCT district, arrest_month FROM placed_arrests)) AS district_months,
       (SELECT count(*) FROM (SELECT DISTINCT arrest_year FROM placed_arrests)) AS arrest_years,
       (SELECT count(*) FROM (SELECT DISTINCT arrest_date FROM placed_arrests)) AS date_texts,
       (SELECT count(*) FROM (SELECT DISTINCT ofns_desc FROM placed_arrests)) AS offences
