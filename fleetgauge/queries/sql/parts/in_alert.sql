CASE sensor WHEN 'temperature' THEN x > 35 WHEN 'humidity' THEN x < 30 WHEN 'distance_cm' THEN x < 20 END
