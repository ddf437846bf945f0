"""Generic DataFrame operators that are independent of the lending schema and tolerate key skew."""
