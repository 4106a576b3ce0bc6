"""Identity resolution across email addresses. The sync itself matches only on exact address."""
