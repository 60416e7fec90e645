-- Cities with the tier letter of their sales area.
SELECT city_id, city_name, area,
  CASE area WHEN '华东大区' THEN 'A级' WHEN '华中大区' THEN 'B级' WHEN '东北大区' THEN 'C级'
            WHEN '西北大区' THEN 'D级' ELSE 'E级' END AS area_level
FROM city_info
