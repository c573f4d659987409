"""Credit cards: loyalty points and the regulatory levy on cash advances."""
