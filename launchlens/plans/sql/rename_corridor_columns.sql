SELECT feature_id, ID_EIXO AS id_Eixo, NOMETRANSP AS NomeTransp, TIPOTRANSP AS TipoTransp FROM transit_corridors
