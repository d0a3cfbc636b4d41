"""Business queries: each public function takes (spark, data_dir, **parameters)
and returns a lazy DataFrame; helpers ending in ``_of`` take DataFrames."""
