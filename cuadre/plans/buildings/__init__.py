"""Building fees: notices and fines for flats with missed payments, and arrears reporting."""
