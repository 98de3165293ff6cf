-- uses: developments
SELECT id_empreendimento, n_unidades, n_unidades_menos_35m2, n_unidades_media, vagas, vagas_menos_35m2 FROM dev
