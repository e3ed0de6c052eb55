SELECT a.codigo_ibge AS here, b.codigo_ibge AS there,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))) AS km
FROM attach_coordinates a JOIN attach_coordinates b ON a.codigo_ibge <> b.codigo_ibge
