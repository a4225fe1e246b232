-- The best typed row of each dividend in the relation `landed`.
SELECT * EXCLUDE (place) FROM $ranked_rows WHERE place = 1
