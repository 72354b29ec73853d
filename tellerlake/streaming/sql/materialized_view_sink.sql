SELECT * FROM segment_cube
