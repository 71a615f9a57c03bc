SELECT * FROM nutritional_infos JOIN brands_infos USING (id) JOIN origins USING (id) JOIN purchase_places USING (id)
