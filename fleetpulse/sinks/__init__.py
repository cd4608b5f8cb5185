"""Result tables and delivery to outside stores."""
