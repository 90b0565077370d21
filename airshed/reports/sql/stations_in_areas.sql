-- Each station with every boundary file that strictly contains it.
SELECT site_id, file_name, edition FROM stations JOIN {{places_in_areas}} USING (latitude, longitude)
