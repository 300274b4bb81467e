-- Survey rows of provinces from 2000 to 2020.
SELECT *
FROM survey_wide
WHERE year BETWEEN 2000 AND 2020
  AND area_code IN (SELECT area_code FROM areas WHERE level = 'province')
