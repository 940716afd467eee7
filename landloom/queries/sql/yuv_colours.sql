SELECT dataset, id,
    0.299 * r + 0.587 * g + 0.114 * b AS yuv_y,
    -0.147 * r - 0.289 * g + 0.436 * b AS yuv_u,
    0.615 * r - 0.515 * g - 0.100 * b AS yuv_v
FROM {scaled_band_means}
