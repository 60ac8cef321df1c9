"""Analysis of an emerging outbreak using weekly case reports and daily article views."""
