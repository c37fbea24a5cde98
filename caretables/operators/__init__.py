"""Generic DataFrame operators. All are independent of the clinical schema and tolerate hot keys."""
