SELECT model_id, ifnull(photo, 'no-photo.png') AS picture FROM shoe_models
