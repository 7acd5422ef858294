"""Job plans: each function turns landed or built tables into one result DataFrame."""
