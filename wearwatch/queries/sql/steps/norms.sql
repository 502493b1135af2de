norm_02, norm_03, norm_04, norm_07, norm_08, norm_09, norm_11,
norm_12, norm_13, norm_14, norm_15, norm_17, norm_20, norm_21
