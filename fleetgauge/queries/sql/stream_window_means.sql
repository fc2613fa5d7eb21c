SELECT * FROM (${resample_windows}) WHERE n_samples > 0
