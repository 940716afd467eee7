SELECT *, [12, 11, 10, 9, 8, 7, 6, 4, 3, 2, 1, 0][
    list_position(
        ['A', 'B', 'C', '1', '2', '3', '4', '5', '6', '7', '8', '9'],
        regexp_replace(cadastralqualityid, '^([1-9])\.0$', '\1'))]::DOUBLE AS quality
FROM {all_plots}
