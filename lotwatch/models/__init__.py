"""Statistical models of the market. Only fitted coefficients are collected to the driver."""
