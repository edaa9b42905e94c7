longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
