SELECT * FROM $build_trip_features
