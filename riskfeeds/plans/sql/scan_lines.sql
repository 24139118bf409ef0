SELECT line FROM br_special_flat
