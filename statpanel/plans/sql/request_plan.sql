-- Every area with every catalogued series of a dataset with an endpoint.
SELECT c.dataset, a.area_code, c.code, e.style,
       CASE e.style WHEN 'paged' THEN e.base_url || '/area/' || a.area_code || '/series/' || c.code
                    WHEN 'odata' THEN e.base_url || '/' || c.code
                    WHEN 'keyed' THEN e.base_url || '/' || c.code || '/' || a.area_code END AS url,
       CASE e.style WHEN 'paged' THEN MAP {'format': 'json', 'date': '1960:2026', 'per_page': '500'}
                    WHEN 'odata' THEN MAP {'$filter': 'SpatialDim eq ''' || a.area_code || ''''}
                    ELSE CAST(MAP {} AS MAP(VARCHAR, VARCHAR)) END AS params
FROM areas a, indicator_catalog c JOIN source_endpoints e ON e.dataset = c.dataset
