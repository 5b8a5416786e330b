SELECT landmark_id, district, style_prim FROM placed_landmarks
