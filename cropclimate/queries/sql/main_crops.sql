-- The main crops: how their labels begin, their common name and their display label.
SELECT * FROM (VALUES
    ('milho', 'milho', 'Milho'), ('soja', 'soja', 'Soja'), ('trigo', 'trigo', 'Trigo'),
    ('algodão', 'algodão', 'Algodão'), ('arroz', 'arroz', 'Arroz'), ('feijão', 'feijão', 'Feijão'),
    ('sorgo', 'sorgo', 'Sorgo'), ('cana', 'cana-de-açúcar', 'Cana-de-Açúcar')
) AS listed (prefix, main_name, main_label)
