-- An expression: the standard normal distribution function at z, by Hart's approximation.
abs((z > 0)::DOUBLE - CASE WHEN abs(z) > 37 THEN 0 ELSE exp(-z * z / 2)
    * ((((((3.52624965998911e-2 * abs(z) + 7.00383064443688e-1) * abs(z) + 6.37396220353165e0) * abs(z)
        + 3.3912866078383e1) * abs(z) + 1.12079291497871e2) * abs(z) + 2.21213596169931e2) * abs(z)
        + 2.20206867912376e2)
    / (((((((8.83883476483184e-2 * abs(z) + 1.75566716318264e0) * abs(z) + 1.6064177579207e1) * abs(z)
        + 8.67807322029461e1) * abs(z) + 2.96564248779674e2) * abs(z) + 6.37333633378831e2) * abs(z)
        + 7.93826512519948e2) * abs(z) + 4.40413735824752e2) END)
