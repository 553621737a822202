"""Models trained on the dataset to impute missing values and detect misparsed records."""
